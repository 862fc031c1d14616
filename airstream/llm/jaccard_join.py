"""Similarity join on word n-grams by vertical partitioning.

Every text is a set of 64-bit hashes of its word n-grams, in one global order.
Two texts link when the Jaccard similarity of their sets reaches a threshold.

1. Frequent n-grams are counted over all documents and come last in the order.
   Texts that link share n-grams among the rare first few of each (prefix filter),
   and the longer the texts, the more of them: with prefixes longer by m - 1 they
   share at least m. Only prefixes are shuffled, and texts that share fewer n-grams
   with others are left alone.
2. Texts that share a common passage and little else must not all meet. A set is
   mixed if frequent n-grams make up less than 2t / (1 + t) of it, for a threshold t.
   Two mixed sets that link share more than their frequent n-grams, so they meet over a rare
   one, and the lists of frequent n-grams only join a set that is not mixed with others.
3. The order is cut into fragments. For each candidate pair the partial
   overlaps are counted fragment by fragment and summed, so neither a very long
   text nor a popular one meets in a single task.
4. A large group of near copies is not expanded into all its pairs: each text is
   first compared with the few hubs it shares most n-grams with; afterwards only
   candidates that are still in different components are compared. A parity sketch
   (for each of 1024 classes of n-grams, whether their number is odd) differs in at
   most as many bits as the sets differ in n-grams and so rules out most of these
   pairs for certain. No link between components is lost: the components are exact.

Texts with equal sets are one node throughout, named by a 64-bit fingerprint of
the set (two different sets share one with a chance of about n^2 / 2^65).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.llm.components import connected_components, written
from airstream.llm.textbytes import U, mix, shingle_sets, small_batches
from airstream.session import run_dir, ship_package, table_path

FRAGMENT_BITS = 3          # the global order is cut into 2^3 fragments
FREQUENT_AT_LEAST = 16     # an n-gram in fewer documents needs no place of its own in the order
FREQUENT_AT_MOST = 200_000  # size of the table of frequent n-grams (12 bytes each in every task)
SIZE_FOR_ONE_MORE = 64      # n-grams of a text for each further one that prefixes must share
HUBS = 3                   # hubs that a text is compared with before the remaining candidates
FLUSH = 4_000_000          # n-grams counted together in one task
SKETCH_WORDS = 16           # 64-bit words of a set's parity sketch
FILTER_WORDS = 1 << 18     # 64-bit words of the bitmap that selects candidate sets (2 MB)


def must_share(size: int | Column) -> int | Column:
    """How many n-grams the prefixes of two linked sets share at least, by the smaller size."""
    return 1 + (F.floor(size / SIZE_FOR_ONE_MORE) if isinstance(size, Column) else size // SIZE_FOR_ONE_MORE)


def fingerprint(grams: np.ndarray) -> np.int64:
    with np.errstate(over="ignore"):
        total = np.add.reduce(mix(grams ^ U(0xA5A5A5A5A5A5A5A5)), dtype=U)
    return mix(np.array([total + U(len(grams))], dtype=U)).view(np.int64)[0]


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    counts = np.bincount((grams & U(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def count_repeated(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """n-grams found in several documents of one task, with their counts."""
    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate([np.zeros(0, U), *held])
        held.clear()
        grams.sort()
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
        n = np.diff(np.append(first, len(grams)))
        return pa.record_batch({"gram": grams[first[n > 1]].view(np.int64), "n": n[n > 1]})

    held, size = [], 0
    for batch in small_batches(batches, 0):
        for grams in shingle_sets(batch.column(0), words):
            held.append(grams)
            size += len(grams)
            if size >= FLUSH:
                yield counts(held)
                size = 0
    yield counts(held)


def prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, frequent: np.ndarray,
             counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: set size, fingerprint, sketch, its number of frequent n-grams, and the prefix in the global order with its number of rare ones."""
    for batch in small_batches(batches, 1):
        sizes, names, lists, sketches, common, rare = [], [], [], [], [], []
        for grams in shingle_sets(batch.column(1), words):
            n = len(grams)
            sizes.append(n)
            names.append(int(fingerprint(grams)) if n else None)
            sketches.append(parity_sketch(grams))
            common.append(0)
            if n and len(frequent):
                at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                often = np.where(frequent[at] == grams, counts[at], 0)
                if often.any():
                    common[-1] = int(np.count_nonzero(often))
                    grams = grams[np.lexsort((grams, often))]
            lists.append(grams[:n + must_share(n) - (percent * n + 99) // 100] if n else grams)
            rare.append(min(len(lists[-1]), n - common[-1]))
        ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, U), *lists]).view(np.int64)
        yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                               "set_id": pa.array(names, pa.int64()), "common": pa.array(common, pa.int64()), "rare": pa.array(rare, pa.int32()),
                               "sketch": pa.array(sketches, pa.list_(pa.int64())),
                               "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})


def segments(batches: Iterator[pa.RecordBatch], words: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The n-grams of candidate sets, one row for each fragment of the order."""
    for batch in small_batches(batches, 0):
        rows: list[tuple] = []
        for grams in shingle_sets(batch.column(0), words):
            if not len(grams):
                continue
            name = fingerprint(grams)
            high = int(name.view(U)) >> 40
            if not int(bitmap[high >> 6]) >> (high & 63) & 1:
                continue
            fragment = (grams >> U(64 - FRAGMENT_BITS)).astype(np.int64)
            for k in np.unique(fragment).tolist():
                rows.append((int(name), k, len(grams), grams[fragment == k].view(np.int64)))
        yield pa.record_batch({
            "set_id": pa.array([r[0] for r in rows], pa.int64()), "fragment": pa.array([r[1] for r in rows], pa.int32()),
            "size": pa.array([r[2] for r in rows], pa.int64()), "grams": pa.array([r[3] for r in rows], pa.list_(pa.int64()))})


def frequent_grams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of the corpus, sorted by hash, and their counts.

    Counted over all documents; at most FREQUENT_AT_MOST of them are kept, which
    bounds the table. The order only decides how few candidates there are.
    """
    found = docs.select("text").mapInArrow(partial(count_repeated, words=words), "gram long, n long")
    top = (found.groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_AT_LEAST)
           .orderBy(F.desc("n"), "gram").limit(FREQUENT_AT_MOST).toArrow())
    grams = top["gram"].to_numpy().view(U)
    order = np.argsort(grams)
    return grams[order], top["n"].to_numpy()[order]


def candidate_bitmap(sets: DataFrame) -> np.ndarray:
    """A 2^24-bit map of the fingerprints in `sets`; other sets rarely pass it, these always do."""
    high = F.shiftrightunsigned("set_id", 40)
    words = (sets.groupBy(F.shiftright(high, 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (high % 64).cast("int"))).alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_WORDS, dtype=U)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(U)
    return bitmap


def links(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold: partial overlaps by fragment, summed."""
    left = parts.select(F.col("set_id").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("grams").alias("left"))
    right = parts.select(F.col("set_id").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("grams").alias("right"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("left", "right"))).alias("shared"),
                                      F.max(F.col("size_a") + F.col("size_b")).alias("both")))
    return overlap.filter(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("a", "b")


def with_hubs(members: DataFrame) -> DataFrame:
    """Members of each n-gram's list with its hub, the set with the largest share of frequent n-grams.

    In a group of near copies that is one with few edits of its own, so the others are close to it.
    """
    # The share in 1/1023 and, for a fixed choice among equal ones, bits of the fingerprint.
    share = F.floor(1023 * F.col("common") / F.col("n_shingles"))
    key = F.shiftleft(share, 53) + F.shiftrightunsigned("set_id", 11)
    return members.join(members.groupBy("gram").agg(F.max_by("set_id", key).alias("hub")), "gram")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Each set with the few hubs it shares most prefix n-grams with."""
    best = Window.partitionBy("set_id").orderBy(F.desc("shared"), "hub")
    return (members.filter("set_id != hub").groupBy("set_id", "hub").agg(F.count("*").alias("shared"))
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= HUBS)
            .select(F.col("hub").alias("a"), F.col("set_id").alias("b")))


def remaining_pairs(members: DataFrame, component: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidates that share enough prefix n-grams and are in different components.

    For each n-gram the members outside its most common component meet all
    others, so the members of one large component never meet each other, and in a
    frequent n-gram's list no two mixed sets do. Pairs that differ too much in size or
    sketch are never formed.
    """
    at = (members.join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
          .select("gram", "set_id", F.col("n_shingles").alias("size"), F.coalesce("component", "set_id").alias("component"), "frequent", "common",
                  ((100 + percent) * F.col("common") < 2 * percent * F.col("n_shingles")).alias("mixed")))
    main = (at.groupBy("gram", "component").agg(F.count("*").alias("n"))
              .groupBy("gram").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("components"))
              .filter("components > 1").select("gram", F.col("top.component").alias("main")))
    met = at.join(main, "gram").join(sketches, "set_id")
    # Parts of a list: 0 for a rare n-gram, else 1 for sets that are not mixed and 2 for mixed ones.
    part = F.when(~F.col("frequent"), 0).when(F.col("mixed"), 2).otherwise(1).alias("part")
    meets = F.when(~F.col("frequent"), F.array(F.lit(0))).when(F.col("mixed"), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))
    columns = ["gram", "set_id", "size", "component", "sketch", "common", "mixed"]
    x = met.filter("component != main").select(*(F.col(c).alias(f"{c}_x") for c in columns), F.explode(meets).alias("part_x"))
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_x")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    smaller, larger = F.least("size", "size_x"), F.greatest("size", "size_x")
    fits = ((F.col("component") != F.col("component_x")) & (100 * smaller >= percent * larger)
            & ((100 + percent) * differing <= (100 - percent) * (smaller + larger)))
    # Of the n-grams that two linked mixed sets share, the rare ones are those beyond their frequent ones.
    beyond = F.ceil(percent * (smaller + larger) / (100 + percent)) - F.least("common", "common_x")
    needed = F.when(F.col("mixed") & F.col("mixed_x"), F.greatest(F.lit(1), F.least(must_share(smaller), beyond))).otherwise(must_share(smaller))
    return (x.join(met.select(*columns, part), (F.col("gram") == F.col("gram_x")) & (F.col("part") == F.col("part_x")) & fits)
            .groupBy(F.least("set_id", "set_id_x").alias("a"), F.greatest("set_id", "set_id_x").alias("b"))
            # Two members outside the most common component meet twice.
            .agg(F.count_distinct("gram").alias("shared"), F.min(needed).alias("needed"))
            .filter("shared >= needed").select("a", "b"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, folder: str | None = None) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of `percent` / 100 or more.

    `docs` needs doc_id and text; other columns are ignored. Returns one row for
    each row of `docs`: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id reachable over links, itself included. Texts that are null,
    empty or without words have no n-grams and stay alone. Repeated rows repeat in
    the result with equal values. Intermediate tables go below `folder`, by default
    a fresh one in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or run_dir(spark, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent, counts = frequent_grams(docs, words)
    sets = written(docs.mapInArrow(partial(prefixes, words=words, percent=percent, frequent=frequent, counts=counts),
                                   "doc_id long, n_shingles long, set_id long, common long, rare int, sketch array<long>, prefix array<long>"), f"{folder}/sets")
    grams = (sets.select("set_id", "rare", F.posexplode("prefix").alias("place", "gram"))
             .select("set_id", "gram", (F.col("place") >= F.col("rare")).alias("frequent")))
    sizes = sets.select("set_id", "n_shingles", "common").distinct()
    shared = grams.groupBy("gram").agg(F.min("set_id").alias("one"), F.max("set_id").alias("other")).filter("one != other").select("gram")
    members = grams.join(shared, "gram").distinct().join(sizes, "set_id")
    enough = (members.groupBy("set_id").agg(F.count("*").alias("n"), F.first("n_shingles").alias("size"))
              .filter(F.col("n") >= must_share(F.col("size") * percent / 100)).select("set_id"))
    members = written(members.join(enough, "set_id"), f"{folder}/members")
    bitmap = candidate_bitmap(members.select("set_id"))
    parts = written(docs.select("text").mapInArrow(partial(segments, words=words, bitmap=bitmap),
                                                   "set_id long, fragment int, size long, grams array<long>")
                    .dropDuplicates(["set_id", "fragment"]), f"{folder}/segments")
    near = written(links(hub_pairs(with_hubs(members)), parts, percent), f"{folder}/hub-links")
    component = connected_components(near, f"{folder}/hub-components")
    sketches = sets.join(members.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("sketch").alias("sketch"))
    more = written(links(remaining_pairs(members, component, sketches, percent), parts, percent), f"{folder}/more-links")
    component = connected_components(near.unionByName(more), f"{folder}/components")
    classes = (sets.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
               .join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "set_id")
            .join(classes.join(least, "component").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents` at five words and a similarity of 0.8."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")))
