"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lockstep.llm.html_lines import extract_page_lines
from lockstep.llm.page_outline import Role
from lockstep.llm.page_text import longest_common_subsequence, extract_main_text
from lockstep.llm.queries import page_texts
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import read_records, collect_records, values


def test_longest_common_subsequence_matches_recursive_reference():
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        return max(
            lcs_length(left[1:], right),
            lcs_length(left, right[1:]),
            (left[0] == right[0]) + lcs_length(left[1:], right[1:]),
        )

    rng = Random(1)
    for _ in range(300):
        left, right = (
            tuple(rng.choices(range(5), k=rng.randrange(12))) for _ in range(2)
        )
        indices = longest_common_subsequence(left, right)
        assert indices == sorted(set(indices))
        assert (
            len(indices)
            == lcs_length(left, right)
            == lcs_length(tuple(left[i] for i in indices), right)
        )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>&amp;lt; &eacute;&#x41;&nbsp; \n c<br>d", "ab&lt; éA c|d"),
        (
            '<title>t</title><script>a="</p><p>"</script><style>p{}</style><!-- <p>c -->x < y',
            "x < y",
        ),
        ('<p title="a > b">kept<P>too</div></span><p', "kept|too"),
        (
            "<header>site</header><main>intro<article><header><h1>T</h1></header><p>a</article></main>end",
            "T|a",
        ),
        (
            '<article><p>a<aside>b</aside><form>c</form><section id="comments"><article><p>d</article></section>',
            "a",
        ),
        (
            '<div class="has-sidebar"><p>a<div class="side ad-slot">b</div><p hidden>c<p>d</div>',
            "a|d",
        ),
        ('<ul><li><a href="/">home</a><li>see <a href="/x">this</a></ul>', "see this"),
        (
            '<form><nav>menu</nav><h1>T</h1><p>a</p><div class="ad">b</div></form>',
            "T|a",
        ),
        ("<header><h1>Site</h1><p>motto</p></header><footer>end</footer>", ""),
        (
            '<article><p>a<div class="social-icons">b</div><div class="site-comments-2"><p>c</div></article>',
            "a",
        ),
        ('<article><h1></h1></article><div class="ad"><p>a<p>b</div>', ""),
        ('<div id="cookie-banner"><p>a</div><div role="navigation">b</div><p>c', "c"),
        ("<nav>never closed<main><p>a</main>", "a"),
        (
            "<article><p>a long first post</article><article><p>ok</article>",
            "a long first post|ok",
        ),
        (
            '<h1>T</h1><p>story<div id="comments"><article><p>a far longer comment</article></div>',
            "T|story",
        ),
        (
            "<h1>Site</h1><div>motto</div><article><p>the whole story</article>",
            "the whole story",
        ),
        ("<main><p>one</main><main><p>two</main>", "one"),
        ("<div>" * 20_000 + f"deep &#{'9' * 5000};", "deep �"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_markup_only(page, text):
    assert (
        "|".join(
            line.text
            for line in extract_page_lines(page)
            if line.role != Role.FURNITURE
        )
        == text
    )


@pytest.mark.parametrize("run_pages", [1, 7, 64])
def test_removes_unmarked_templates_and_keeps_articles(spark, run_pages):
    def make_article(seed, n_paragraphs=4):
        return [generate_text(f"{seed} {i}", 30) for i in range(n_paragraphs)]

    def render_page(section, lines, tag="div"):
        paragraphs = "".join(f"<p>{line}</p>" for line in lines[1:])
        return (
            f"<div>Welcome to our {section} pages</div><{tag}><h1>{lines[0]}</h1>{paragraphs}"
            f"<div>Tell a friend</div></{tag}><div>All {section} rights reserved</div>"
        )

    articles = {
        f"{section}/{n:02}": make_article(f"{section} {n}")
        for section in ("news", "shop")
        for n in range(20)
    }
    articles["news/05?print"] = articles["news/05"]
    articles["news/08b"] = [*articles["news/08"][:3], "An update."]
    articles["news/11"] = ["Hi", "ok"]
    articles["shop/04"] = make_article("long", 2000)
    cases = [
        (f"//www.big.example/{path}", render_page(path[:4], lines), " ".join(lines))
        for path, lines in articles.items()
    ]
    for url in ("HTTP://Two.example:80/1#top", "https://two.example/2"):
        lines = [*make_article(url), "Both quote this."]
        cases.append((url, render_page("own", lines, "article"), " ".join(lines)))
    unpaired_text = "Welcome to our news pages T Tell a friend All news rights reserved"
    cases += [
        (url, render_page("news", ["T"]), unpaired_text)
        for url in ("https://single.example", None, "", "no address")
    ]
    cases += [
        ("https://big.example/news/03x", empty_html, "")
        for empty_html in (None, "", " ", "<html></html>")
    ] + cases[:2]

    pages_df = spark.createDataFrame(
        cases, "url string, html string, expected string"
    ).repartition(5)
    rows = collect_records(
        extract_main_text(
            with_conflicting_columns(pages_df, "text page host shared blocks"),
            run_pages=run_pages,
        )
    )
    assert len(rows) == len(cases)
    assert [row["text"] for row in rows] == [row["expected"] for row in rows]
    assert {row["page"] for row in rows} == {"own"}


def test_template_removal_does_not_shuffle_html(spark, settings):
    html_expr = "concat('<div>Welcome</div><h1>Story ', id, '</h1><p>Text ', id, '</p><div>Goodbye</div>') AS html"
    pages_df = (
        spark.range(300)
        .selectExpr("id", "concat('//one.example/', id) AS url", html_expr)
        .checkpoint()
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        extracted_df = extract_main_text(pages_df).drop("html")
        actual = sorted(
            (row.id, row.text, row.n_shared_lines) for row in extracted_df.collect()
        )
        with redirect_stdout(StringIO()) as plan:
            extracted_df.explain("formatted")
    assert actual == [(i, f"Story {i} Text {i}", 2) for i in range(300)]
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan.getvalue())
    assert exchange_inputs and not any(
        "html#" in columns for columns in exchange_inputs
    )


def test_query_extracts_article_from_each_sample_page(spark, larger_tables):
    expected = []
    for page in read_records(larger_tables, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(
        page_texts(spark, larger_tables), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def run_text_extraction(spark, data_dir, pages):
    """Run the page_texts query on (url, html) pairs and return the extracted texts in input order."""
    rows = [
        {"page_id": page_id, "url": url, "html": page}
        for page_id, (url, page) in enumerate(pages)
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "pages.parquet")
    return [
        text for _, text in values(page_texts(spark, str(data_dir)), "page_id", "text")
    ]


def test_extracts_articles_from_common_layouts_with_and_without_same_host_pages(
    spark, tmp_path
):
    skip_link, article = (
        '<a href="#content">Skip to content</a>',
        "<h1>{0}</h1><p>{1}</p><p>{2}</p>",
    )
    layouts = [
        f'{skip_link}<div class="content-sidebar-wrap"><main><article>{article}</article></main><aside>{{3}}</aside></div>',
        f'<div>Site</div><article class="post comments-open">{article}</article>',
        f'{skip_link}<form id="page"><nav>{{3}}</nav><div>{article}</div></form>',
        '<article><h1>{0}</h1><section id="binary-search"><p>{1}</p></section><p>{2}<div class="ad">{3}</article>',
        f"<div>{article}</div><article><p>{{3}}</p></article>",
        '<div class="with-ads sidebar-left"><h2>{0}</h2><p>{1}</p><p>{2}</p><div class="promo">{3}</div></div>',
        '<div><h2>{0}</h2><p>{1} {2}</div><article><h2><a href="/more">More</a></h2><p>{3} {3} {3}</article>',
        '<article><div class="page-header"><h1>{0}</h1></div><div class="text ad-supported"><p>{1}<p>{2}</div>',
        '<article><h1>{0}</h1><section id="binary-search"><div id="linear-search">{1} {2}</div></section></article>',
        f'<article>{article}<div class="hosted-comments"><p>{{1}} {{3}}<p>{{2}} {{3}}</div></article>',
        f'<main><article>{article}</article><article class="comment-body"><p>{"{1} " * 9}</article></main>',
    ]
    pages, expected = [], []
    for layout_index, layout in enumerate(layouts):
        for page_index in range(21):
            lines = [
                generate_text(f"{layout_index} {page_index} {i}", n_words)
                for i, n_words in enumerate((5, 40, 30, 8))
            ]
            pages.append(
                (
                    f"https://{'www' if page_index else 'alone'}.site{layout_index}.example/{page_index}",
                    layout.format(*lines),
                )
            )
            expected.append(" ".join(lines[:3]))
    assert run_text_extraction(spark, tmp_path, pages) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1>T</h1><p>STORY<h2>3 Comments</h2><h4>Ann</h4><p>STORY too<h2>Leave a Reply</h2><p>log in",
            "T|STORY",
        ),
        (
            "<article><div><p>STORY<h3>Kommentare (1)</h3><p>gut</div><p>end</article>",
            "STORY|end",
        ),
        (
            "<article><p>STORY<section><h2>Comments</h2><article><p>STORY too</article></section></article>",
            "STORY",
        ),
        ("<p>STORY<h3>2 thoughts on “T”</h3><ol><li>fine<li>STORY too</ol>", "STORY"),
        (
            '<p>STORY<div itemprop="comment">a</div><div itemtype="https://schema.org/WPAdBlock"><p>b</div>',
            "STORY",
        ),
        (
            '<article><span class="sr-only">skip</span><p>STORY<div aria-hidden="true">icon</div></article>',
            "STORY",
        ),
        ("<p>STORY<div>© 2024 Town News. All rights reserved.</div>", "STORY"),
        (
            "<article><p>STORY<h2>Comments</h2><p>They begin with #.</article>",
            "STORY|Comments|They begin with #.",
        ),
        (
            "<article><p>STORY<h2>3 Comments</h2><p>a<h2>4 Strings</h2><p>b</article>",
            "STORY|3 Comments|a|4 Strings|b",
        ),
        (
            "<article><h1>T</h1><p>By Ann<h4>3 comments</h4><p>STORY</article>",
            "T|By Ann|3 comments|STORY",
        ),
        (
            '<h1>T</h1><p>STORY<h4><a href="#c">3 comments</a></h4><p>more',
            "T|STORY|more",
        ),
        (
            '<div aria-hidden="true"><article><p>STORY</article></div><div>Sign up</div>',
            "STORY",
        ),
        (
            "<article><p>Copyright 1976 changed the law.</article>",
            "Copyright 1976 changed the law.",
        ),
        (
            "<blockquote><p>Stay home.</p><footer>The mayor</footer></blockquote>",
            "Stay home.|The mayor",
        ),
    ],
    ids=lambda value: value[:50],
)
def test_removes_comments_and_notices_without_class_hints_and_keeps_similar_content(
    page, text
):
    article = " ".join(generate_text(1, 80).split())
    content_lines = [
        line.text
        for line in extract_page_lines(page.replace("STORY", article))
        if line.role != Role.FURNITURE
    ]
    assert "|".join(content_lines).replace(article, "STORY") == text


def test_random_markup_parses_without_errors_or_empty_lines():
    rng = Random(1)
    tags = [
        f"<{slash}{tag}>"
        for tag in "h2 h3 div article main p a nav li".split()
        for slash in ("", "/")
    ]
    fragments = [
        *tags,
        "<h2>Comments</h2>",
        "<h3>2 replies</h3>",
        "<h2>Topic</h2>",
        "Comments",
        "words",
    ]
    for _ in range(3000):
        assert all(
            line.text
            for line in extract_page_lines(
                "".join(rng.choices(fragments, k=rng.randrange(20)))
            )
        )


def test_shared_lines_override_markup_when_selecting_main_region(spark, tmp_path):
    about_html = f"<article><h1>About us</h1><p>{generate_text('about', 60)}</article>"
    articles = [generate_text(n, 50) for n in range(6)]
    pages = [
        (f"//one.example/{i}", f"<div><p>{article}</div>{about_html}")
        for i, article in enumerate(articles)
    ]
    assert [
        line.text
        for line in extract_page_lines(pages[0][1])
        if line.role == Role.FURNITURE
    ] == articles[:1]
    assert run_text_extraction(spark, tmp_path, pages) == articles


def test_page_pairing_and_template_removal_match_reference_including_ties(
    spark, tmp_path
):
    rng, pages, expected = Random(1), [], []
    for host, size in (("big", 150), ("small", 3), ("pair", 2)):
        # All pages use the same line order, so the longest common subsequence of two pages is their intersection.
        paths = sorted(
            {
                "/" + "".join(rng.choices("abc", k=rng.randint(1, 6)))
                for _ in range(size)
            }
        )
        lines = [
            [f"own {path}" * 9, *(f"line {n}" for n in range(6) if rng.random() < 0.5)]
            for path in paths
        ]
        for i, path in enumerate(paths):
            neighbours = [
                j for j in range(max(i - 2, 0), min(i + 3, len(paths))) if j != i
            ]
            neighbours.sort(
                key=lambda j: (-len(commonprefix([path, paths[j]])), abs(j - i), j)
            )
            nearest_overlap, *other_overlaps = [
                overlap
                for j in neighbours
                if (overlap := set(lines[i]) & set(lines[j]))
            ] or [set()]
            template_lines = (
                nearest_overlap & set().union(*other_overlaps)
                if other_overlaps
                else nearest_overlap
            )
            pages.append(
                (f"//{host}.example{path}", "".join(f"<p>{line}" for line in lines[i]))
            )
            expected.append(
                " ".join(line for line in lines[i] if line not in template_lines)
            )
    assert run_text_extraction(spark, tmp_path, pages) == expected
