"""Tokens, page text, personal data and benchmark leaks on small texts, odd ones included."""

import hashlib
import os
import random
import re

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airstream.llm.byte_bpe import SPLIT, PrefixEncoder, TextEncoder, Vocabulary, read_ranks, token_digests
from airstream.llm.decontamination import Benchmark, characters, contaminated_passages
from airstream.llm.page_text import main_text
from airstream.llm.personal_data import personal_spans, redacted

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
VOCABULARY = Vocabulary(RANKS)
ENCODER = TextEncoder(VOCABULARY)
PLAIN = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=VOCABULARY.ids, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aeths' \n\té1", max_size=60))
def test_encoding_equals_the_library(text):
    assert ENCODER.encode(text) == PLAIN.encode_ordinary(text)


def test_edits_and_appends_keep_the_encoding_exact():
    rng, coder = random.Random(3), PrefixEncoder(VOCABULARY, b"the encoding of this text is kept up to date " * 8)
    for _ in range(100):
        start = rng.randint(0, len(coder.data))
        coder.replace(start, min(len(coder.data), start + rng.randint(0, 5)), rng.choice([b"", b" the", b"xy", b"ing "]))
        coder.append(rng.choice([b"", b"s", b" end"]))
        assert coder.ids() == PrefixEncoder(VOCABULARY, coder.data).ids()


def test_token_digests(spark):
    texts = ["Hello  world\n", None, "", "é中😀 it's 12", "b" * 20_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for r in token_digests(docs, RANKS).collect():
        ids, sha = PLAIN.encode_ordinary(texts[r.doc_id] or ""), lambda b: hashlib.sha256(b).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(" ".join(map(str, ids)).encode()), sha((texts[r.doc_id] or "").encode()))


def test_main_text_of_pages():
    # Made-up page for the test.
    page = ('<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
            '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text that is long enough to count.<p>Short.'
            '<form>Your name</form><section class="comments"><p>I disagree with all of this text, says a reader.</p></section></article>'
            '<footer>&copy; x</footer>')
    assert main_text(page) == "A & B\nFirst bold text that is long enough to count.\nShort."
    assert [main_text(x) for x in (None, "", "<nav>menu</nav>", "plain &lt;text&gt;")] == ["", "", "", "plain <text>"]


def test_personal_data(spark):
    # Made-up addresses and numbers for the test.
    texts = {1: "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", 2: "4111 1111-1111 1111 call +1 (988) 555-2485 now 4111111111111112", 3: None, 4: "",
             5: "1 " * 50_000 + "a" * 100_000 + "+1" + " " * 50_000, 6: 'the password=b7db7aa4a5fcc78305 of x'}
    docs = spark.createDataFrame([(i, t, "?") for i, t in texts.items()], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_spans(docs).collect()}
    assert got[1].spans == "email:2:7,email:7:13,ip:14:21,ip:22:29"
    assert got[2].spans == "card:0:19,phone:25:42"
    assert got[3].spans == got[4].spans == got[5].spans == "" and got[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[6].spans == "secret:13:31" and got[6].n_card == 0
    clean = {r.doc_id: r.text for r in redacted(docs).collect()}
    assert clean[1] == "é <EMAIL><EMAIL> <IP>.<IP> 999.1.1.1" and clean[3] is None and clean[5] == texts[5]
    assert personal_spans(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_with_small_edits(spark):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item, other = words(40), words(40)
    edited = re.sub("a", "z", item, count=3).replace(" ", "\n ", 5)
    docs = spark.createDataFrame([(1, words(300) + " " + item.upper() + " " + words(20), 0), (2, words(50) + " " + edited, 0), (3, words(500), 0),
                                  (4, None, 0), (5, "", 0), (6, item[:len(item) // 2], 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in contaminated_passages(docs, benchmark).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == 0 and 0 < got[2, 7] <= 3
    assert contaminated_passages(docs, benchmark.limit(0)).count() == contaminated_passages(docs.limit(0), benchmark).count() == 0


def test_a_missing_character_is_found_at_the_ends_of_a_text():
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdefghijklmno") for _ in range(n))
    item, rest = letters(100), letters(200)
    benchmark = Benchmark([7], [characters(item)])
    for cut in (0, 3, 50, 97, 99):
        copy = item[:cut] + item[cut + 1:]
        for text, at in ((copy, 0), (copy + " " + rest, 0), (rest + " " + copy, 201)):
            (leak,) = benchmark.leaks(text)
            assert leak["edits"] == 1 and abs(leak["start"] - at) <= 1 and abs(leak["end"] - at - 99) <= 1
            assert 0 <= leak["start"] < leak["end"] <= len(text)


def test_short_items_are_found_as_whole_words():
    benchmark = Benchmark([1, 2, 3, 4], [characters(x) for x in ("New York", "york city", "3+4=7", "a much longer item of the benchmark")])
    found = lambda text: [(x["item_id"], x["start"], x["end"], x["edits"]) for x in benchmark.leaks(text)]
    assert found("In new\n York City (3+4=7).") == [(1, 3, 11, 0), (2, 7, 16, 0), (3, 18, 23, 0)]
    assert found("new yorker, anew york, 13+4=7") == found("") == found(None) == []


def test_short_and_grouped_private_values(spark):
    # Made-up numbers and passwords for the test.
    values = {"my ssn is {} and": "123-45-6789", "passport number: {}.": "X1234567", "PIN: {}": "4821", "password={}, ok": "hunter2", "the password: {}": "letmein",
              "pay to IBAN {} soon": "DE89 3704 0044 0532 0130 00"}
    plain = ["in 2020 100 people came", "the key to the house", "chapter 12 34 of the book", "a long account of the year"]
    texts = [text.format(value) for text, value in values.items()] + plain
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in redacted(docs).orderBy("doc_id").collect()]
    assert got == [text.format("<SECRET>") for text in values] + plain


def test_an_article_counts_in_any_wrapper():
    # Made-up pages for the test.
    article = "<article><h1>Title</h1><p>A paragraph that is long enough to count as text.</p><p>And another one.</p></article>"
    text = "Title\nA paragraph that is long enough to count as text.\nAnd another one."
    for wrapper in ("<div class='content with-sidebar'>{}</div>", "<div class='no-sidebar'>{}</div>", "<div class='sidebar-left'>{}</div>",
                    "<form id='aspnetForm'><div>{}</div></form>", "<nav><ul><li>Menu{}"):
        assert main_text(f"<body>{wrapper.format(article)}</body>") == text
        assert main_text(f"<body><main>{wrapper.format(article)}</main></body>") == text
    teaser = "<article><p>Another text that is only announced here, at some length.</p></article>"
    for block in ("comments", "ad", "sidebar"):
        assert main_text(f"<body>{article}<div class='{block}'>{teaser}</div></body>") == text
    assert main_text(f"<body><div class='comments'>{teaser}</div></body>") == ""
    assert main_text("<body><div class='content with-sidebar'><p>Plain text of a page.</p></div></body>") == "Plain text of a page."
    assert main_text("<body><form action='/'><div><p>Plain text of a page.</p></div></form></body>") == "Plain text of a page."


def test_short_regions_beside_the_text_are_kept():
    # Made-up page for the test.
    part = lambda size: "<div>" + "".join(f"<p>{'word ' * (size // 5)}</p>" for _ in range(20)) + "</div>"
    links = "<div>" + "<p><a href='/'>Another page</a></p>" * 5 + "</div>"
    lines = main_text(f"<body><div>{part(1000)}{part(100)}{part(100)}{links}</div></body>").split("\n")
    assert len(lines) == 60 and not any("Another" in line for line in lines)
