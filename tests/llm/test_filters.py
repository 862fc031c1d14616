"""URL filter, quality, toxicity and licence scan on small tables, odd rows included."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airstream.llm import boosted_trees
from airstream.llm.licences import scan_licences
from airstream.llm.quality import document_quality, score_quality, statistics
from airstream.llm.toxicity import document_toxicity, score_toxicity
from airstream.llm.url_filter import judge, seed_urls, train

DOCS = "doc_id long, text string, score string, label string"


def test_url_rules_and_parsing(spark):
    # Made-up urls for the test.
    urls = ["http://A.Example.NET/en/1?x#y", "https://x.net/", "https://x.net", "http://example.com/de/a", "http://notexample.com/de/a",
            "no url", None, "", "https://casino-pills.test/free-bets", "x://h?/en/", "http://example.org/fr/\n"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in judge(pages.union(pages.limit(1)), train(seed_urls(spark))).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (got[1].rule, got[2].rule, got[3].rule, got[4].rule) == ("net/", None, "example.com/de/", None)
    assert all((got[i].host, got[i].path, got[i].verdict) == ("", "", "allow") for i in (5, 6, 7))
    assert got[8].verdict == "block" and got[9].host == "h" and got[10].rule == "org/fr/"
    assert judge(pages.limit(0), train(seed_urls(spark))).count() == 0


def test_forest_learns_an_interaction():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(int)
    forest = boosted_trees.fit(rows[:1500], labels[:1500])
    assert ((forest.scores(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_classifiers_take_odd_rows_and_empty_tables(spark, score):
    docs = spark.createDataFrame([(1, None, "a", "b"), (2, "", "a", "b"), (3, "word " * 200_000, "a", "b"), (None, "x", None, None),
                                  (4, "a" * 3_000_000, "", ""), (4, "same", "", ""), (4, "same", "", "")], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 0, 1), (3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = score(docs, labels).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 and r.held_out is not None for r in rows)
    assert score(docs.limit(0), labels.limit(0)).count() == 0
    assert {r.held_out for r in rows if r.doc_id} == {zlib.crc32(str(i).encode()) % 4 == 2 for i in (1, 2, 3, 4)}


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.98), (document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    data = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    right = job(spark, data).filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_licence_statements(spark):
    docs = spark.createDataFrame([(1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore", "", ""), (2, None, "", ""), (3, "", "", ""),
                                  (4, "The license of the driver was found under the version of the story.", "", ""),
                                  (5, "x\n\nThis work is licensed under the GNU General\nPublic License, version 3.\n\ny", "", ""),
                                  (6, "RELEASED under the MIT license", "", ""), (6, "RELEASED under the MIT license", "", "")], DOCS)
    got = [(r.doc_id, r.licence) for r in scan_licences(docs).collect()]
    # The first line of text 5 fits both versions; such a tie goes to the first by name.
    assert set(got) == {(1, "Apache-2.0"), (5, "GPL-2.0"), (5, "GPL-3.0"), (6, "MIT")} and got.count((6, "MIT")) == 2
    assert scan_licences(docs.limit(0)).count() == 0


def test_licence_statements_that_share_their_line(spark):
    texts = ["Copyright 2020 Acme. All rights reserved.", "A story about rights and a long walk home. It ends well. Licensed under CC BY 4.0.",
             "Some words, then this work is licensed under\nthe GNU General Public License, version 3. And more words follow here.",
             "This text is licensed under CC BY 4.0.\n\nThe end", "They have a license to sail, and all rights to the boat."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.licence, r.passage) for r in scan_licences(docs).collect())
    assert got == [(0, "proprietary", "all rights reserved"), (1, "CC-BY-4.0", "licensed under cc by 4 0"),
                   (2, "GPL-3.0", "this work is licensed under the gnu general public license version 3"),
                   (3, "CC-BY-4.0", "this text is licensed under cc by 4 0")]


def test_notices_of_the_gnu_licences_are_told_apart(spark):
    notice = ("This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
              "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    kinds = {"GPL-2.0": ("program", "General", "2"), "GPL-3.0": ("program", "General", "3"), "LGPL-2.1": ("library", "Lesser General", "2.1"),
             "LGPL-3.0": ("library", "Lesser General", "3"), "AGPL-3.0": ("program", "Affero General", "3")}
    docs = spark.createDataFrame([(i, notice.format(*parts)) for i, parts in enumerate(kinds.values())], "doc_id long, text string")
    assert [r.licence for r in scan_licences(docs).orderBy("doc_id").collect()] == list(kinds)


def test_memory_of_text_statistics_does_not_grow_with_the_batch():
    texts = pa.array([f"{i} " + "so it is " * 60_000 for i in range(100)] + [None, ""])
    tracemalloc.start()
    rows = statistics(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    assert np.array_equal(rows, np.concatenate([statistics(texts[i:i + 1]) for i in range(len(texts))]))
    assert statistics(texts[:0]).shape == (0, rows.shape[1])
