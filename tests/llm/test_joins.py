"""Near-duplicate groups and nearest vectors against brute force."""

import random
import re

import numpy as np

from airstream.llm.components import connected_components
from airstream.llm.jaccard_join import similar_groups
from airstream.llm.nearest_vectors import nearest


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, linked):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def test_components_of_a_chain_a_star_and_a_loop(spark, out_dir):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 0)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), out_dir + "/c").collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_groups_equal_brute_force(spark):
    # Made-up words: near copies with one to six edits, a passage that many texts share, and odd rows.
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    passage, texts = words(60), [None, "", " \n", "One two", "one TWO", "É a b c d", "é a b c d"]
    for size in (7, 12, 40, 150):
        origin = words(size)
        for edits in range(7):
            copy = list(origin)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 99)}"
            texts += [" ".join(copy)] * (1 + edits % 2)
    texts += [" ".join(words(rng.randint(5, 30)) + passage) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, gram string")
    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), linked)
    got = similar_groups(docs.union(docs.limit(9))).collect()
    assert len(got) == len(texts) + 9
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id]) for r in got)
    assert similar_groups(docs.limit(0)).count() == 0


def test_texts_that_share_a_passage_below_the_threshold(spark):
    # Made-up words: 500 texts are alike in 84 of about 108 words, some of them once more with an edit.
    rng = random.Random(9)
    passage = [f"p{i}" for i in range(84)]
    own = [[f"o{rng.randint(0, 10**6)}" for _ in range(24)] for _ in range(500)]
    texts = [passage + tail for tail in own] + [passage + tail[:-1] + ["edit"] for tail in own[:60]]
    texts += [passage, passage[1:], passage + own[0][:8], ["long"] + passage * 2_000]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [shingles(" ".join(t)) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), linked)
    assert len(set(want.values())) > 400
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == want


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[100:130] = vectors[50]  # ties
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(i, v, 1) for i, v in odd] + [(3, vectors[3].tolist(), 1)],
                                  "vec_id long, embedding array<float>, score int")
    got = {}
    for r in nearest(table, "vec_id % 50 = 0", block_rows=64).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    wide = vectors.astype(float)
    for q in range(0, 300, 50):
        cosine = wide @ wide[q] / (np.linalg.norm(wide, axis=1) * np.linalg.norm(wide[q]))
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-round(cosine[i], 12), i))[:5]
        assert [got[q][k][0] for k in range(1, 6)] == order
        assert np.allclose([got[q][k][1] for k in range(1, 6)], cosine[order], atol=1e-12)
    assert set(got) == set(range(0, 300, 50)) and nearest(table.limit(0), "true").count() == 0
