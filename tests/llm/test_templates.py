"""Tests for main-text extraction and boilerplate removal on synthetic sites."""

from collections import Counter

import pytest

from holdfast.llm import templates
from holdfast.llm.article import extract_article_text
from holdfast.llm.html_tree import Page
from holdfast.sources.scratch import materialize
from tests.builders import column, get_physical_plan
from tests.llm.corpora import create_pages_df, generate_text

LICENCE = "Shared under a made-up licence."
SHARE_PROMPT = "Tell your friends about us."

# These layouts have no markup that identifies boilerplate. {ad} rotates between pages, and {note} is unique per page.
LAYOUTS = [
    "<div>Our site</div><div class=b>{ad}</div><div class=c><h1>{title}</h1>{body}<p>{plea}</div><div>Bye</div>",
    "<table><tr><td>Our site<td>{ad}<tr><td>Links<td><h2>{title}</h2>{body}<div>{ad}</div></table><p>{plea}",
    "<p>Our site<div>{ad}</div><h1>{title}</h1>{body}<p>{plea}",
    "<h1>Our site</h1><div><div class=t><h1>{title}</h1></div><div class=u>{body}</div></div><div><p>{note}</div>",
    "<div>{ad}</div><article><h1>{title}</h1><div class=v>{ad}</div>{body}<p>{plea}</article><div>{note}</div>",
]


def generate_site_pages(host, layout, num_pages):
    """Yield `(url, html, expected text)` for each page. A third of the articles end with the same licence."""
    for i in range(num_pages):
        title, lines = generate_text(f"{host} {i}", 5), [
            generate_text(f"{host} {i} {line_no}", 30) for line_no in range(2)
        ]
        lines += [LICENCE] * (i % 3 == 0)
        body = "".join(f"<p>{line}</p>" for line in lines)
        note = generate_text(f"note {i}", 8)
        html = layout.format(
            title=title,
            body=body,
            ad=f"Buy thing {i % 4}",
            plea=SHARE_PROMPT,
            note=note,
        )
        yield f"https://{host.upper() if i % 2 else host}:443/{i}", html, "\n".join(
            [title, *lines]
        )


@pytest.mark.parametrize(
    "max_shared", [templates.MAX_SHARED_SUBTREES, 0], ids=["in place", "joined"]
)
def test_removes_per_host_boilerplate_without_markup_hints(
    spark, as_if_large, monkeypatch, max_shared
):
    monkeypatch.setattr(templates, "MAX_SHARED_SUBTREES", max_shared)
    pages = [
        page
        for i, layout in enumerate(LAYOUTS)
        for page in generate_site_pages(f"site{i}.example", layout, 15)
    ]
    result_df = templates.extract_main_text(
        create_pages_df(spark, [(i, *page[:2]) for i, page in enumerate(pages)])
    )
    assert column(result_df, "text", "url") == {url: text for url, _, text in pages}


def test_broadcast_templates_avoid_shuffle_and_match_join_output(spark, monkeypatch):
    rows = [
        (i, *page[:2])
        for i, page in enumerate(generate_site_pages("site.example", LAYOUTS[0], 9))
    ]
    _, url, html = rows[0]
    rows += [
        rows[0],
        (None, url, html),
        (20, None, html),
        (21, "", html),
        (22, url, None),
        (23, "//b.example", html),
    ]
    pages_df = create_pages_df(spark, rows).repartition(
        spark.sparkContext.defaultParallelism
    )
    result_df = templates.extract_main_text(materialize(pages_df))
    assert "Exchange" not in get_physical_plan(result_df)

    monkeypatch.setattr(templates, "MAX_SHARED_SUBTREES", 0)
    actual = Counter(result_df.collect())
    assert actual == Counter(
        templates.extract_main_text(pages_df).collect()
    ) and actual.total() == len(rows)


def test_counts_subtrees_per_host_and_deduplicates_pages(spark):
    rows = [
        (f"http://a.example/{i}", f"<p>{SHARE_PROMPT}<p>Text {i}") for i in range(3)
    ]
    rows += [
        (f"http://b.example/{i}", f"<p>{SHARE_PROMPT}<p>Mirrored") for i in range(9)
    ] + [(None, f"<p>{SHARE_PROMPT}")]
    pages_df = create_pages_df(spark, [(i, *row) for i, row in enumerate(rows)])
    assert templates.site_templates(pages_df).drop("subtree").collect() == [
        ("a.example", 3, 3, True)
    ]
    texts = column(templates.extract_main_text(pages_df), "text", "page_id")
    assert (texts[0], texts[3], texts[12]) == (
        "Text 0",
        f"{SHARE_PROMPT}\nMirrored",
        SHARE_PROMPT,
    )


def test_keeps_article_republished_with_varying_boilerplate(spark):
    layouts = [
        "<article><p>One<p>Two</article><footer>{}",
        "<div><h1>One</h1><p>Two</div><div class=ad>{}",
    ]
    rows = [
        (f"http://{host}.example/{i}", html.format(i))
        for host, html in enumerate(layouts)
        for i in range(6)
    ]
    result_df = templates.extract_main_text(
        create_pages_df(spark, [(i, *row) for i, row in enumerate(rows)])
    )
    assert {row.text for row in result_df.collect()} == {"One\nTwo"}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("bare  text", "bare text"),
        (
            "<p>caf&eacute; &amp;amp;&nbsp;&#x263A;\n&#0000000065; 1 < 2",
            "café &amp; ☺ A 1 < 2",
        ),
        ("<P>in<B>line</B> <a href='a>b'>link</a><BR>next", "inline link\nnext"),
        ("<p><b>open<p>still</b> here", "open\nstill here"),
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- <p>no --><p>yes<script>cut",
            "yes",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table><pre>f\n g</pre>",
            "a\nb\nc\nd\ne\nf g",
        ),
        (
            "<header><h1>Site</h1></header><nav>Go</nav><main><p>a</main><aside>b</aside><footer>c</footer>",
            "a",
        ),
        (
            "<article><header><h1>Title</h1><p>By me</header><p>a<form>Mail<button>Go</form></article>",
            "Title\na",
        ),
        (
            "<article><p>a <span class=ad>buy <span>it</span></span>b<p hidden>c<div id=userComments>d</article>",
            "a b",
        ),
        (
            "<div class='cookie-notice'>Ok?</div><div class='post has-sidebar tag-social'><p>a<p>b</div>",
            "a\nb",
        ),
        (
            "<form><div class=menu>Go</div><h1>Title</h1><p>All in one form</form>",
            "Title\nAll in one form",
        ),
        (
            "<div><a href=1>Home</a> | <a href=2>News</a> | <a href=3>Jobs</a></div><p>Text",
            "Text",
        ),
        (
            "<div><section><h1>a</h1><p>b</section><section><h2>c</h2><p>d</section></div>",
            "a\nb\nc\nd",
        ),
        (
            "<article><h1>a</h1></article><div class=comments><article><p>a much longer reply</article></div>",
            "a",
        ),
        (
            "<article class=comments-open><h1>a</h1><p>b</article><footer>a much longer footer",
            "a\nb",
        ),
        (
            "<table><tr><td>Aside<td>First block<br><br>Second block</table>",
            "First block\nSecond block",
        ),
        ("<nav>Only a menu</nav>", ""),
    ],
)
def test_extracts_single_page_text_from_markup_only(html, text):
    assert extract_article_text(Page(html), (), ()) == text


@pytest.mark.parametrize(
    "noise", ["<div>", "<b>", "</div>", "<a href='>'>", "<!---->", "<li>"]
)
def test_parses_pathological_markup_without_recursion_or_quadratic_time(noise):
    page = Page(noise * 30_000 + "<p>deep &#" + "9" * 5000)
    assert extract_article_text(page, (), ()) == "deep \ufffd" and page.subtree_hashes(
        "host"
    )
