"""A manifest that proves each row of a dataset: hash trees as a content-addressed store.

Every row is a leaf. Leaves with one `lang` form a tree in order of doc_id, in which
each two consecutive nodes become the digest of both (a last one alone becomes the
digest of itself) until one is left, the subroot. The subroots form a last tree in
order of lang, whose top is the root of the dataset.

The store holds records from a digest to its children: a record stands for a part
of a tree of at most ten levels and lists the digests at its foot. Whoever asks for
leaves starts at the root's record and follows the binary digits of the leaf's rank
down to the next record, collecting the sibling at each turn. Requests that share a
record share its way down, so the root's record is not read once for each leaf, and no
task holds more than one record's children at a time. Reversed, the collected
siblings are the proof: with them a leaf's digest folds up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.llm.components import written
from airstream.operators.ranking import global_positions
from airstream.session import run_dir, ship_package, table_path

SPAN = 10  # levels of a tree in one record, which so has at most 2^SPAN children
LEFT, RIGHT, ALONE = "<", ">", ""  # a step of a proof: the sibling's side and digest, or neither
TABLE_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

RECORD = "tree string, part long, size long, height int, digest string, children array<string>"
RECORD_SCHEMA = pa.schema({"tree": pa.string(), "part": pa.int64(), "size": pa.int64(), "height": pa.int32(), "digest": pa.string(),
                           "children": pa.list_(pa.string())})
NODE = "tree string, part long, digest string, top string, steps array<string>"
NODE_SCHEMA = pa.schema({"tree": pa.string(), "part": pa.int64(), "digest": pa.string(), "top": pa.string(), "steps": pa.list_(pa.string())})
PROOF = "id long, leaf string, claimed string, subroot string, proof array<string>, folded_root string"
PROOF_SCHEMA = pa.schema({"id": pa.int64(), "leaf": pa.string(), "claimed": pa.string(), "subroot": pa.string(),
                          "proof": pa.list_(pa.string()), "folded_root": pa.string()})


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(children: list[str], height: int) -> list[list[str]]:
    """The nodes of a record level by level, its children first and its top last."""
    levels = [children]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest_of("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def way_down(levels: list[list[str]], child: int) -> list[str]:
    """The steps from a record's top to one of its children."""
    steps = []
    for depth in range(len(levels) - 2, -1, -1):
        here = child >> depth
        steps.append(LEFT + levels[depth][here - 1] if here & 1 else RIGHT + levels[depth][here + 1] if here + 1 < len(levels[depth]) else ALONE)
    return steps


def fold(digest: str, proof: list[str]) -> str:
    """The root that a leaf's digest gives with the siblings of its proof."""
    for step in proof:
        digest = digest_of(step[1:] + digest if step[:1] == LEFT else digest + step[1:])
    return digest


def make_record(row: dict, span: int) -> Iterator[dict]:
    """The record over neighbouring nodes of a tree that has `size` nodes at their level."""
    children, height = [node["digest"] for node in row["nodes"]], min(span, (row["size"] - 1).bit_length())
    yield {"tree": row["tree"], "part": row["part"], "size": (row["size"] - 1 >> span) + 1, "height": height,
           "digest": levels_above(children, height)[-1][0], "children": children}


def pass_down(row: dict, span: int) -> Iterator[dict]:
    """From a record to those of its children that requests lead to."""
    levels = levels_above(row["children"], row["height"])
    for child in row["wanted"]:
        yield {"tree": row["tree"], "part": (row["part"] << span) + child, "digest": row["children"][child], "top": row["top"],
               "steps": row["steps"] + way_down(levels, child)}


def prove(row: dict) -> Iterator[dict]:
    """From a record of leaves to the proofs of the requested ones."""
    levels = levels_above(row["children"], row["height"])
    for request in row["wanted"]:
        leaf, proof = row["children"][request["child"]], (row["steps"] + way_down(levels, request["child"]))[::-1]
        yield {"id": request["id"], "leaf": leaf, "claimed": request["claimed"], "subroot": row["top"], "proof": proof,
               "folded_root": fold(request["claimed"] or leaf, proof)}


def for_each(function: Callable[[dict], Iterator[dict]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply `function` to one row, that is one record, at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(function(batch.slice(at, 1).to_pylist()[0])), schema=schema)
    return run


def build_trees(leaves: DataFrame, folder: str, span: int) -> list[DataFrame]:
    """Write the records over `leaves` (tree, rank, size of the tree, digest), a table for each level of records."""
    levels, nodes = [], leaves
    while True:
        parts = nodes.groupBy("tree", F.shiftright("rank", span).alias("part")).agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        levels.append(written(parts.mapInArrow(for_each(partial(make_record, span=span), RECORD_SCHEMA), RECORD), f"{folder}/records-{len(levels)}"))
        nodes = levels[-1].filter("size > 1").select("tree", F.col("part").alias("rank"), "size", "digest")
        if nodes.isEmpty():
            return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: tree, digest."""
    roots = [records.filter("size = 1").select("tree", "digest") for records in levels]
    return roots[0] if len(roots) == 1 else roots[0].unionByName(tops(levels[1:]))


def descend(levels: list[DataFrame], roots: DataFrame, requests: DataFrame, folder: str, span: int) -> DataFrame:
    """Proofs of requested leaves (tree, rank, id, claimed), from the roots (tree, digest, top, steps) down.

    `claimed` is the digest that somebody holds for the leaf, null for the stored one.
    """
    frontier = None
    for level in range(len(levels) - 1, -1, -1):
        here = roots.join(levels[level].filter("size = 1").select("tree"), "tree").select("tree", F.lit(0).cast("long").alias("part"), "digest", "top", "steps")
        frontier = here if frontier is None else frontier.unionByName(here)
        store = levels[level].select("digest", "height", "children").dropDuplicates(["digest"])
        child = F.pmod(F.shiftright("rank", span * level), F.lit(1 << span)).cast("int").alias("child")
        wanted = requests.select("tree", F.shiftright("rank", span * (level + 1)).alias("part"), child, *(["id", "claimed"] if level == 0 else []))
        if level:
            groups = wanted.distinct().groupBy("tree", "part").agg(F.collect_list("child").alias("wanted"))
        else:
            groups = wanted.groupBy("tree", "part").agg(F.collect_list(F.struct("child", "id", "claimed")).alias("wanted"))
        rows = frontier.join(groups, ["tree", "part"]).join(store, "digest")
        if level:
            frontier = written(rows.mapInArrow(for_each(partial(pass_down, span=span), NODE_SCHEMA), NODE), f"{folder}/passed-{level}")
    return rows.mapInArrow(for_each(prove, PROOF_SCHEMA), PROOF)


def with_ranks(rows: DataFrame, tree: Column, order: list[Column]) -> DataFrame:
    """`rows` with their tree, their rank in it from 0 and its size, where `order` keeps trees together."""
    placed = global_positions(rows.withColumn("tree", tree), order)
    trees = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    return placed.join(trees, "tree").withColumn("rank", F.col("position") - F.col("first")).drop("position", "first")


def proofs(leaves: DataFrame, folder: str, span: int = SPAN) -> tuple[DataFrame, str | None]:
    """Build the trees over `leaves` and prove each leaf; returns the proofs and the root.

    `leaves` has id, lang, leaf (a digest) and claimed (the digest to check against the
    root, null for the leaf's own). The proofs have id, leaf, claimed, subroot, proof (steps
    from the leaf to the root: '<' or '>' for the sibling's side with its digest, or an
    empty one where a node had no sibling) and folded_root. Leaves of one lang and id are
    ordered by digest and repeated leaves are each proved. Without leaves the root is null.
    """
    ship_package(leaves.sparkSession)
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    ranked = written(with_ranks(written(leaves, f"{folder}/leaves"), language, [F.asc_nulls_first("lang"), F.asc_nulls_first("id"), F.asc("leaf")]),
                     f"{folder}/ranked")
    levels = build_trees(ranked.select("tree", "rank", "size", F.col("leaf").alias("digest")), f"{folder}/trees", span)
    subroots = tops(levels).join(ranked.select("tree", "lang").distinct(), "tree").withColumnRenamed("tree", "language")
    crown = written(with_ranks(subroots, F.lit("root"), [F.asc_nulls_first("lang")]), f"{folder}/subroots")
    crown_levels = build_trees(crown.select("tree", "rank", "size", "digest"), f"{folder}/crown", span)
    top = tops(crown_levels).first()
    start = tops(crown_levels).select("tree", "digest", F.col("digest").alias("top"), F.array().cast("array<string>").alias("steps"))
    to_subroots = descend(crown_levels, start, crown.select("tree", "rank", F.col("rank").alias("id"), F.lit(None).cast("string").alias("claimed")),
                          f"{folder}/crown", span)
    roots = written(to_subroots.join(crown.select(F.col("rank").alias("id"), "language"), "id")
                    .select(F.col("language").alias("tree"), F.col("leaf").alias("digest"), F.col("leaf").alias("top"), F.reverse("proof").alias("steps")),
                    f"{folder}/to-subroots")
    return descend(levels, roots, ranked.select("tree", "rank", "id", "claimed"), f"{folder}/trees", span), top and top["digest"]


def measured(value: Column) -> Column:
    """A value as its length in bytes, a colon and the value; a null as '-'."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: list[Column]) -> Column:
    return F.sha2(F.concat(*map(measured, columns)), 256)


def document_proofs(spark: SparkSession, data_dir: str, span: int = SPAN) -> DataFrame:
    """Prove all `documents`, some of which were tampered with after the manifest was made.

    Where 7 divides the crc32 of a doc_id, the row to check has one more in n_chars.
    Returns doc_id, leaf, subroot, root, proof_sha256 (of the siblings from the leaf to
    the root), folded_root (from the row to check and the proof) and verified.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tampered = [F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in TABLE_COLUMNS]
    leaves = docs.select(F.col("doc_id").cast("long").alias("id"), "lang", leaf_digest([F.col(c) for c in TABLE_COLUMNS]).alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, leaf_digest(tampered)).alias("claimed"))
    found, root = proofs(leaves, run_dir(spark, "manifest"), span)
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", F.lit(root).cast("string").alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
