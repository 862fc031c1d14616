"""Allow or block URLs: a rule list first, a trained classifier for the rest.

The classifier is a logistic regression over hashed character n-grams of host and
path, trained from a small labelled table. Parsing, rules and scoring are column
expressions and ML transformers, so pages are judged in the scan that reads them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.url_seeds import ALLOW, BLOCK
from airstream.session import table_path

GRAMS = (3, 4)       # lengths of the character n-grams
PLACES = 1 << 14     # hashed feature places
BLOCK_FROM = 0.6     # probability from which a URL is blocked
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths that start with `path`."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null or a text without `://`."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_grams(urls: DataFrame) -> DataFrame:
    """Add `grams`: the character n-grams of host and path, each marked with its part."""
    def grams(part: str, mark: str, n: int) -> Column:
        letters = F.col(f"{part}_letters")
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(letters) - n + 1, F.lit(1))),
                           lambda i: F.concat(F.lit(mark), F.array_join(F.slice(letters, i, n), "")))

    split = urls.withColumns({f"{part}_letters": F.split(F.concat(F.lit("^"), part, F.lit("$")), "") for part in ("host", "path")})
    return (split.withColumn("grams", F.concat(*(grams(part, part[0], n) for part in ("host", "path") for n in GRAMS)))
            .drop("host_letters", "path_letters"))


def seed_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: url, blocked."""
    rows = [spark.range(1).select(F.explode(F.split(F.lit(text.strip()), "\n")).alias("url"), F.lit(label).alias("blocked"))
            for text, label in ((BLOCK, 1.0), (ALLOW, 0.0))]
    return rows[0].unionByName(rows[1]).withColumn("url", F.concat(F.lit("https://"), "url"))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table of urls and labels (url, blocked 0 or 1)."""
    host, path = host_and_path("url")
    rows = with_grams(labelled.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("blocked")))
    hashing = HashingTF(inputCol="grams", outputCol="places", numFeatures=PLACES, binary=True)
    model = LogisticRegression(featuresCol="places", labelCol="blocked", regParam=0.02, maxIter=60,
                               probabilityCol="chances", predictionCol="guess", rawPredictionCol="margins")
    return PipelineModel([hashing, model.fit(hashing.transform(rows))])


def judge(pages: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict on every row of `pages` (page_id, url).

    Returns page_id, host, path, rule (null if none fits), verdict and the
    classifier's score. A URL without a host gives no reason to block and is allowed.
    Other columns are ignored; repeated rows repeat.
    """
    host, path = host_and_path("url")
    scored = model.transform(with_grams(pages.select("page_id", host.alias("host"), path.alias("path"))))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = (F.col("score") >= BLOCK_FROM) & (F.col("host") != "")
    return (scored.select("page_id", "host", "path", rule.alias("found"), F.element_at(vector_to_array("chances"), 2).alias("score"))
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the urls of all `pages`."""
    return judge(spark.read.parquet(table_path(data_dir, "pages")), train(seed_urls(spark)))
