"""All sites, articles and reader comments in these tests are synthetic, and some pages are deliberately malformed."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.rows import assert_same_rows, table
from zonetally.llm import queries
from zonetally.llm.site_templates import (
    TemplateThresholds,
    extract_main_text,
    detect_site_templates,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
LEGAL = generate_text(-1, 400)
PLEA = "Please support our work."


def article(number):
    return [
        f"Title {number}",
        *(generate_text(10 * number + part, 30) for part in range(3)),
    ]


def make_non_semantic_page(number, title, *paragraphs):
    """Build a page with no markup distinguishing template from article, and legal text longer than the article."""
    first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=q{number}><h1>The site</h1></div><div><h1>{title}</h1>{first}<div>Offer {number % 4}</div>"
        f"{''.join(rest)}<p>{PLEA}</p></div><div><div><b>Reader {number}</b><p>{generate_text(-number - 9, 20)}</div></div>"
        f"<div><p>{LEGAL}<p>All rights reserved</div>"
    )


def extract_texts(spark, rows, *args):
    return extract_main_text(
        table(spark, PAGES_SCHEMA, rows).repartition(3), *args
    ).select("page_id", "text")


def test_removes_non_semantic_template_by_block_frequency(spark, no_broadcasts):
    rows = [
        (
            n,
            f"https://{'News' if n % 2 else 'news'}.test/{n}",
            make_non_semantic_page(n, *article(n)),
        )
        for n in range(16)
    ]
    assert_same_rows(
        extract_texts(spark, rows), [(n, "\n".join(article(n))) for n in range(16)]
    )
    assert all(
        LEGAL in row.text
        for row in extract_texts(
            spark, rows, TemplateThresholds(min_pages=17)
        ).collect()
    )
    counts = detect_site_templates(table(spark, PAGES_SCHEMA, rows)).select(
        "host", "n_pages", "site_wide"
    )
    assert_same_rows(
        counts, [("news.test", 16, True)] * 6 + [("news.test", 4, False)] * 4
    )


def test_templates_are_scoped_per_host(spark):
    rows = [
        (n, f"https://news.test/{n}", make_non_semantic_page(n, *article(n)))
        for n in range(16)
    ]
    urls = ["http://other.test/", *[None] * 6, *["no host"] * 6]
    rows += [
        (100 + n, url, f"<p>Note {n}</p><p>{PLEA}</p>") for n, url in enumerate(urls)
    ]
    assert_same_rows(
        extract_texts(spark, rows).filter("page_id >= 100"),
        [(100 + n, f"Note {n}\n{PLEA}") for n in range(13)],
    )


def test_preserves_duplicate_articles_and_quoted_paragraphs(spark):
    articles = [article(n) + ["A much quoted line."] * (n < 7) for n in range(16)] + [
        article(77)
    ] * 60
    rows = [
        (
            n,
            f"http://a.test/{n}",
            make_non_semantic_page(min(n, 16), *blocks) + f"<nav>{n}",
        )
        for n, blocks in enumerate(articles)
    ]
    assert_same_rows(extract_texts(spark, rows), enumerate(map("\n".join, articles)))


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<nav><a href=/>Home</a></nav><div class=cookie-notice>We count visits.</div><footer>2020</footer>": "",
    "<title>T</title><script>a='</p><p>b'</script><style>p{}</style><!-- <p>c --><p>d<![if x]>e": "de",
    "<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &lt;p&gt; &#x1F600;&eacute;<br>d<p><p><i>e": "a bc &amp; <p> 😀é\nd\ne",
    "<header><h1>Site</h1></header><main><article><header><h1>A</h1></header><p>b <a href=/>c</a><aside>x</aside>"
    "<ul><li>d<li>e</ul><div class=adSlot>x</div><ul><li><a href=1>more</a><li><a href=2>more</a></ul>"
    "<p hidden>x<p>f<span class=ad>x</span><button>x</button><footer>x</footer></article>"
    f"<section id=comments><article>{LEGAL}</article></section></main><form>Search <input></form>": "A\nb c\nd\ne\nf",
    "<form><div class=with-sidebar><h1>A</h1><p>long enough<div class=sidebar>x</div></div></form>": "A\nlong enough",
    "<table><tr><td><a href=1>one</a><br><a href=2>two</a><td><h2>A</h3>bb<br>cc<tr><td>x</table>": "A\nbb\ncc",
    "<h1>A</h1><div class=t><p>bb<p>cc</div><div role=banner>x</div><div class=t><p>d<p>e</div></b>": "A\nbb\ncc\nd\ne",
    "<P title='a > b' CLASS=lead>1 < 2<svg/><SCRIPT src=a.js /> still<textarea><p>x</TEXTAREA><!-->!": "1 < 2 still!",
    "a" + "<!--<a b='" * 50_000: "a",
    "<article>one</article><article>two</article>": "one",
    "<div><h1>A</h1><p>b<ol class=commentlist><li>x</ol><div id=kommentare>x</div><p class=publicidad>x": "A\nb",
    "<div><h1>A</h1><p>b<ins class=adsbygoogle>x</ins><label>x<input></label><div itemprop=comment>x": "A\nb",
    "<h1>A</h1><p aria-label='Share of votes'>b<p aria-label=Advertisement>x<p aria-hidden=true>x": "A\nb",
    "<div aria-hidden=true><h1>A</h1><p>behind a dialog</div><dialog>x</dialog>": "A\nbehind a dialog",
    f"<article class='post tag-cookies category-social'><h2>A</h2><p>b</article><p class=comment>{LEGAL}": "A\nb",
    "<h1>A</h1><div itemprop=articleBody><p>bb<p>cc</div><div><p>xxx<p>xxx</div>": "A\nbb\ncc",
    f"<article><p>a<p>b<section><h2>1 thought</h2><article><p>{LEGAL}</article></section></article>": "a\nb",
    "<article><header><p>a<p>b</header><p>c<article><p>d<p>e</article><article>f</article>": "a\nb\nc\nd\ne\nf",
    "<article><p>a<h2>The end</h2><footer>x</footer></article>": "a\nThe end",
    "<div>" * 20_000 + "deep": "deep",
    "<blockquote>a" * 30_000: "\n".join("a" * 30_000),
    f"<p>{LEGAL}" * 2_000: "\n".join([LEGAL] * 2_000),
}


def test_single_page_host_uses_markup_heuristics(spark):
    rows = [
        (n, f"http://host{n}.test", page) for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert dict(extract_texts(spark, rows).collect()) == dict(
        enumerate(SINGLE_PAGE_CASES.values())
    )


@pytest.mark.parametrize(
    "rows", [[(None, None, None), *[(1, "http://a.test", "<p>a")] * 9], []]
)
def test_preserves_rows_and_passthrough_columns(spark, rows):
    pages = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).selectExpr(
        "*", "0 AS page", "0 AS Text"
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == [*pages.columns[:-1], "text", "n_template_blocks"]
    assert_same_rows(
        extracted.select("page_id", "host", "text"),
        [(n, "mine", "a" if n else "") for n, *_ in rows],
    )


def test_handles_host_and_page_skew(spark, no_broadcasts):
    page_ids = spark.range(60_000).selectExpr("if(id % 2 = 0, 0, id) AS n")
    pages = page_ids.selectExpr(
        "n",
        "concat('http://a.test/', n) AS url",
        f"concat('<p>', n, '<p>{PLEA}') AS html",
    )
    results = extract_main_text(pages).selectExpr(
        "text = string(n) AS right", "n_template_blocks"
    )
    assert_same_rows(results.groupBy(*results.columns).count(), [(True, 1, 60_000)])


def test_main_texts_query_extracts_articles_from_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        parts = re.split(
            r"</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.main_texts(spark, str(data_root / "sf0.1")).drop("n_template_blocks"),
        expected,
    )


def test_templates_from_previous_crawl_apply_to_single_new_page(spark, out_dir):
    crawl = [
        (n, f"https://news.test/{n}", make_non_semantic_page(n, *article(n)))
        for n in range(17)
    ]
    detect_site_templates(table(spark, PAGES_SCHEMA, crawl[:16])).write.parquet(out_dir)
    known_templates = spark.read.parquet(out_dir)
    batch = [crawl[16], (99, "https://other.test/", f"<p>Note<p>{PLEA}")]
    assert all(
        PLEA in row.text or LEGAL in row.text
        for row in extract_texts(spark, batch).collect()
    )
    cleaned = extract_texts(
        spark, batch, TemplateThresholds(), known_templates.union(known_templates)
    )
    assert_same_rows(cleaned, [(16, "\n".join(article(16))), (99, f"Note\n{PLEA}")])


def test_random_tag_soup_yields_trimmed_blocks_in_document_order(spark):
    rng = random.Random(11)
    tags = "a article b br div form h1 h2 header li main nav p script section svg table td tr ul".split()
    tag_formats = (
        "<{}>",
        "</{}>",
        "<{}/>",
        "<{} class='comment'>",
        "<{} class=story>",
        "<{} hidden>",
    )
    markup = [tag_format.format(tag) for tag in tags for tag_format in tag_formats] + [
        "<!-- x -->",
        "\n\t",
        "&#32;",
    ]

    def generate_html():
        return "".join(
            rng.choice([f" {i} ", rng.choice(markup)]) for i in range(rng.randrange(80))
        )

    extracted = dict(
        extract_texts(
            spark,
            [(n, f"http://h{n % 300}.test", generate_html()) for n in range(6_000)],
        ).collect()
    )
    assert len(extracted) == 6_000 and sum(map(bool, extracted.values())) > 3_000
    for text in extracted.values():
        assert re.fullmatch(r"(\d+([ \n]\d+)*)?", text)
        assert text.split() == sorted(set(text.split()), key=int)
