"""Test main-text extraction. All sites, pages and reader comments are synthetic."""

import html
import re

import pytest

from skyledger.llm import jobs
from skyledger.llm.html_blocks import parse_page
from skyledger.llm.style_tree import (
    extract_main_text,
    learn_site_templates,
    build_style_trees,
)
from skyledger.sources.dataset import read_table
from tests.llm.support import assert_extra_columns_preserved, generate_text, table
from tests.support import assert_same_rows, collect_as_dicts, collect_as_tuples

FIELDS = "url string, html string"
LONG_TEXT = generate_text(0, 50)


def article(seed: int) -> list[str]:
    return [generate_text(seed * 100 + i, 25) for i in range(2 + seed % 4)]


def unmarked_page(paragraphs: list[str], offer_seed: int = 0) -> str:
    """Build a page with no markup cues to distinguish content from boilerplate."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div><div>The Daily Test</div><div>News | Sport</div></div><div>{body}</div>"
        f"<div>Offer {generate_text(offer_seed, 8)}</div><div><p>{generate_text(-1, 200)}</p></div>"
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> a\n\t b&nbsp;c<br>d<p>&lt;i&gt; &amp;amp; &#233;&#x41; 1 < 2",
            ["a b c d", "<i> &amp; éA 1 < 2"],
        ),
        ("<p>un<b>bro<i>ken</b></i> <a href='>'>link</a></p>", ["unbroken link"]),
        (
            '<title>t</title><script>"</p><p>"</script ><!-- <p>c --><style>p{}</style><p>a<!-- open',
            ["a"],
        ),
        (
            "<DIV>a<P>b</DIV>c<ul><li>d<li>e</ul><table><tr><td>f<td>g<tr><td>h</table></p></i>",
            list("abcdefgh"),
        ),
        (
            "<header>h</header><nav>n</nav><p>a<button>b</button></p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div id="cookieBar">c</div><p hidden>h<p style="display: none">d<p class="shadow">a',
            ["a"],
        ),
        (
            "<ul><li><a href=/a>Home</a><li><a href=/b>Shop</a></ul><p><a href=/c>A linked line</a>",
            ["A linked line"],
        ),
        (
            '<form><div class="sidebar-layout"><h1>T</h1><p>The whole text</p></div></form>',
            ["T", "The whole text"],
        ),
        (
            "<p>Welcome</p><article><header><h1>T</h1></header><p>a</p><div class='ad-slot'>buy</div><p>b</p>"
            "<section id=comments><article><p>First! And a lot more than the text says.</article></section></article>",
            ["T", "a", "b"],
        ),
        (
            "<h1>T</h1><article><p>The text</p></article><div>More</div>",
            ["T", "The text"],
        ),
        (
            "<div><p>The real text is here</p></div><article>Tease</article>",
            ["The real text is here", "Tease"],
        ),
        (
            f"<div><h1>T</h1><div><p>{LONG_TEXT}<p>a</div><p>b</div><div><div><p>Nice post!</div></div>",
            ["T", LONG_TEXT, *"ab"],
        ),
        (
            f"<section><h1>T</h1><p>{LONG_TEXT}<p>a</section><section><p>b</section><div>Nice!</div>",
            ["T", LONG_TEXT, *"ab"],
        ),
        (
            f"<div><h1>T</h1><p>a</div><div><h2>U</h2><p>{LONG_TEXT}<p>b</div>",
            ["T", "a", "U", LONG_TEXT, "b"],
        ),
        (
            '<div class="site-header"><h1>Site</h1></div><div class="post-header"><h1>T</h1></div><p>a',
            ["T", "a"],
        ),
        pytest.param(
            "<div><b>" * 50_000 + "deep &#" + "9" * 5000,
            ["deep \N{REPLACEMENT CHARACTER}"],
            id="deep",
        ),
        pytest.param("a" + '<a b="' * 50_000, ["a"], id="unclosed"),
    ],
)
def test_parse_page_separates_content_from_boilerplate(markup, expected):
    assert [
        block.text for block in parse_page(markup)[1] if not block.is_furniture
    ] == expected


def test_style_tree_removes_boilerplate_without_markup_cues(spark, as_if_huge):
    # Offers rotate and a third of the pages duplicate one article. A paragraph shared by many articles is still content.
    articles = [
        article(seed) + ["Shared paragraph."] * (seed % 2) for seed in range(40)
    ] + [article(1)] * 20
    pages = [
        ("https://big.example/a", unmarked_page(text, seed % 15), text)
        for seed, text in enumerate(articles)
    ]
    pages += [
        ("http://SMALL.example:80", unmarked_page(article(seed)), article(seed))
        for seed in (50, 51)
    ]
    actual = collect_as_dicts(
        extract_main_text(
            table(spark, [page[:2] for page in pages], FIELDS), markup_cues=False
        )
    )
    assert_same_rows(
        [(row["html"], row["text"]) for row in actual],
        [(page[1], "\n\n".join(page[2])) for page in pages],
    )
    assert_extra_columns_preserved(actual)


def test_importance_is_entropy_and_templates_apply_to_new_pages(spark):
    markup = "<div>Menu</div><div>Advert {}</div><div>The story numbered {}</div>"
    trees_df = build_style_trees(
        table(
            spark,
            [("http://a.example", markup.format(n % 2, n)) for n in range(4)],
            FIELDS,
        )
    )
    text_nodes_df = trees_df.where("information IS NOT NULL").select(
        "pages", "importance"
    )
    assert_same_rows(text_nodes_df, [(4, 0.25), (4, 0.5), (4, 1.0)])
    new_pages_df = table(
        spark,
        [(f"http://{host}.example", markup.format(7, 7)) for host in "ab"],
        FIELDS,
    )
    expected = [
        ("The story numbered 7",),
        ("Menu\n\nAdvert 7\n\nThe story numbered 7",),
    ]
    assert_same_rows(
        extract_main_text(new_pages_df, learn_site_templates(trees_df)).select("text"),
        expected,
    )


def test_site_majority_resolves_ambiguous_blocks(spark):
    """Without the site template, the short page would keep its comment and lose its link-only paragraph."""
    texts = [
        *(article(seed) for seed in range(1, 8)),
        ["<a href=/a>See this</a> <a href=/b>and this</a>"],
    ]
    markup = "<div><h1>T{0}</h1><p>{1}</div><div><div>Comment {0}</div></div>"
    pages = [
        ("http://a.example", markup.format(n, "<p>".join(text)))
        for n, text in enumerate(texts)
    ]
    expected = [
        "\n\n".join([f"T{n}", *text])
        for n, text in enumerate([*texts[:-1], ["See this and this"]])
    ]
    assert_same_rows(
        extract_main_text(table(spark, pages, FIELDS)).select("text"), zip(expected)
    )


def test_removes_repeated_pagination_links_from_content(spark):
    markup = "<div><p>{}<p><a href=/a>Back</a> <a href=/b>Next</a></div>"
    pages_df = table(
        spark,
        [
            ("http://a.example", markup.format(generate_text(seed, 20)))
            for seed in range(4)
        ],
        FIELDS,
    )
    assert_same_rows(
        extract_main_text(pages_df).select("text"),
        [(generate_text(seed, 20),) for seed in range(4)],
    )


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    text = generate_text(1, 80)
    long_text = generate_text(2, 100_000)
    cases = [
        ("http://a.example", None, ""),
        ("http://a.example", "", ""),
        ("http://a.example", "<div>" * 3000 + long_text, long_text),
        *[(None, f"<div>same</div><p>{n}", f"same\n\n{n}") for n in range(3)],
        *[("http://copies.example", f"<p>{text}", text)] * 5,
        *[
            (
                "http://edits.example",
                f"<h1>T</h1><p>{text}<p>{n}",
                f"T\n\n{text}\n\n{n}",
            )
            for n in range(5)
        ],
    ]
    actual_df = extract_main_text(table(spark, [case[:2] for case in cases], FIELDS))
    assert_same_rows(actual_df.select("url", "html", "text"), cases)


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [], FIELDS)).collect() == []


def test_page_texts_job_extracts_each_article(spark, medium_dir):
    expected = []
    for page_id, url, markup in collect_as_tuples(
        read_table(spark, medium_dir, "pages")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, medium_dir), expected)
