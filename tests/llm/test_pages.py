"""Page text: articles are kept whatever their topics are called, and on a whole table. All pages are made up."""

import time

import pytest

from airstream.llm.page_text import main_text, page_texts

TEXT = "The river runs along green hills where old farmers tell long stories of winter."


@pytest.mark.parametrize("page", [
    '<article class="post category-social-media">{}</article>', '<article class="tag-promo">{}</article>', '<article class="post comments-open">{}</article>',
    '<div class="post category-newsletter">{}</div>', '<article><h1 class="banner-title">{}</h1></article>'])
def test_topics_of_a_post_do_not_hide_it(page):
    menu = '<div class="category-menu"><a href="/">Home</a></div>'
    assert main_text(f"<body>{menu}{page.format(f'<p>{TEXT}</p>')}<div class=\"comments\"><p>{TEXT}</p></div></body>") == TEXT


def test_unclosed_tags_take_linear_time():
    begin = time.process_time()
    assert len(main_text("<article><p>" + "<b>word " * 100_000)) == 499_999
    assert time.process_time() - begin < 5


def test_pages_of_a_table(spark, out_dir):
    rows = [(1, "u", f"<article><p>{TEXT}</article>", "x"), (2, None, None, "x"), (3, "", "", None), (None, "u", "<nav>menu</nav>", "x"),
            (1, "u", f"<article><p>{TEXT}</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    pages.write.parquet(f"{out_dir}/pages.parquet")
    got = sorted(((r.page_id, r.text, r.n_chars) for r in page_texts(spark, out_dir).collect()), key=str)
    assert got == sorted([(1, TEXT, len(TEXT))] * 2 + [(2, "", 0), (3, "", 0), (None, "", 0)], key=str)
    pages.limit(0).write.parquet(f"{out_dir}/none/pages.parquet")
    assert page_texts(spark, f"{out_dir}/none").count() == 0
