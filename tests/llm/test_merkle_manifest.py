"""The manifest's roots and proofs against trees built whole in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from airstream.llm import merkle_manifest as mm


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def whole_tree(nodes):
    """Top of a tree and the siblings above each of its leaves."""
    above = [[] for _ in nodes]
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, group in enumerate(groups):
            for leaf in group:
                above[leaf] += [nodes[i ^ 1]] if (i ^ 1) < len(nodes) else []
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], above


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def expected(rows):
    trees, out = {}, []
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        trees[lang].sort(key=lambda row: (row[0], leaf(row)))
    inner = {lang: whole_tree([leaf(r) for r in trees[lang]]) for lang in order}
    root, crown = whole_tree([inner[lang][0] for lang in order])
    for place, lang in enumerate(order):
        for row, siblings in zip(trees[lang], inner[lang][1]):
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            out.append((row[0], leaf(row), inner[lang][0], root, sha("".join(siblings + crown[place])), not changed))
    return sorted(out)


@pytest.mark.parametrize("span", [1, 2, 10])
def test_proofs_equal_whole_trees(spark, out_dir, span):
    rows = [(i * 5, "s", ["en", "é", None, "", "de"][min(i % 7, 2 + i % 3)], None if i % 11 == 0 else i, None if i % 13 == 0 else f"täxt {i}") for i in range(45)]
    rows += [(1000, None, "one", 3, "alone"), (5, "s", "en", 1, "same id"), rows[4], rows[4], (2000, "s", "en", 5, "long " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("tree", F.lit(1))
    docs.write.parquet(f"{out_dir}/documents.parquet")
    got = mm.document_proofs(spark, out_dir, span).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == expected(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_no_rows_and_one_row(spark, out_dir):
    row = (1, None, None, None, None)
    one = spark.createDataFrame([row], "doc_id long, source string, lang string, n_chars long, text string")
    one.write.parquet(f"{out_dir}/one/documents.parquet")
    one.limit(0).write.parquet(f"{out_dir}/none/documents.parquet")
    got = mm.document_proofs(spark, f"{out_dir}/one").first()
    assert (got.leaf, got.root, got.subroot, got.proof_sha256, got.verified) == (leaf(row), leaf(row), leaf(row), sha(""), True)
    assert mm.document_proofs(spark, f"{out_dir}/none").count() == 0
