"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from airstream.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    N, L = len(counts), sum(n for _, _, n in counts)
    df, out = Counter(t for _, c, _ in counts for t in c), []
    for item_id, text in {(i, t) for i, t in items}:
        scores = []
        for doc_id, c, n in counts:
            m = 25 + 75 * n * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    # Made-up words, some in most texts; copies give equal scores.
    rng = random.Random(8)
    words = ["The", "of", "and", "é1", "Ünï"] + [f"w{i}" for i in range(300)]
    text = lambda n: "".join(rng.choice(words[:rng.choice((5, 30, 305))]) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(i, t) for i, t in docs[20:24]]
    docs += [(2000, None), (2001, ""), (2002, " .-"), (None, docs[7][1]), (2003, "the " * 300_000)]
    items = [(1, text(12)), (2, docs[5][1]), (3, docs[7][1] + " the the"), (4, None), (5, "unheard-of"), (None, "w1 w2"), (1, text(3)), (6, text(40)), (6, "")]
    items.append(items[0])
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, query int").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    for k in (1, 10):
        got = ranked_search.search(table, asked, k).collect()
        assert sorted(map(tuple, got), key=str) == every_score(docs, items, k)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 20)
    assert sorted(map(tuple, ranked_search.search(table, asked).collect()), key=str) == every_score(docs, items, 10)
    assert ranked_search.search(table.limit(0), asked).count() == ranked_search.search(table, asked.limit(0)).count() == 0


def test_small_blocks(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 5)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 8)
    bitmap = ranked_search.np.full(1 << 18, ~ranked_search.U(0))
    texts = ["a b c", "", "a", *("a b" for _ in range(9)), " ".join(f"t{i}" for i in range(20)), "b"]
    batch = ranked_search.pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    blocks = [b.to_pylist()[0] for b in ranked_search.index_blocks(iter([batch, batch]), bitmap)]
    assert sorted(d for b in blocks for d in b["doc_ids"]) == sorted(2 * [i for i, t in enumerate(texts) if t])
    assert all(len(b["doc_ids"]) <= 5 and (len(b["docs"]) <= 8 or len(b["doc_ids"]) == 1) for b in blocks)
    assert sum(len(b["docs"]) for b in blocks) == 2 * sum(len(set(t.split())) for t in texts)
