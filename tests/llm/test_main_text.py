"""Test that only the article text is extracted from synthetic HTML pages in several layouts."""

import pytest

from tallyhouse.llm.html_blocks import Page
from tallyhouse.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from tests.llm.texts import (
    RandomTextGenerator,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)
from tests.support import make_df

MENU = "<ul>" + '<li><a href="/">Home<li><a href="/x">About us</a>' * 3 + "</ul>"
LAYOUTS = {
    "semantic": """<head><title>{noise}</title><style>p{{}}</style><script>"</p>"</script></head>
        <header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        </header>{body}<div class="share">Share this</div><section id="comments"><article><p>{noise}
        </article></section></article></main><aside><p>{noise}</aside><footer>{noise}</footer>""",
    "named boxes": """<body class="has-sidebar"><div id="topNav">{menu}</div>
        <div class='cookie-notice'><p>{noise}</div><div class="layout with-sidebar">
        <div class=post><h1>{title}</h1><div class="entry-content">{body}</div></div>
        <div class="widget">Follow us</div></div><form><p>{noise}<button>Send</button></form>""",
    "bare boxes": """<div>{menu}</div><div><div><h1>{title}</h1>{body}</div>
        <div><h3>More</h3>{menu}</div></div><div>© 2020 Example</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td><a href="/i">Imprint</a> | <a href="/p">Privacy</a></table></form>""",
    "unnamed notice": "<div>{noise}</div><article><h1>{title}</h1>{body}{menu}</article>",
}


def generate_page(layout, seed):
    rng = RandomTextGenerator(seed)
    title = rng.prose(5)
    paragraphs = [f"{rng.prose(count)}." for count in (40, 1, rng.randint(5, 90), 25)]
    ad_html = f'<div class="ad">{rng.prose(20)}</div>'
    body = f"<p>{paragraphs[0]}</p>{ad_html}" + "".join(
        f"<p>{text}" for text in paragraphs[1:]
    )
    html = LAYOUTS[layout].format(
        title=title, body=body, menu=MENU, noise=rng.prose(15) + "."
    )
    return html, "\n".join([title, *paragraphs])


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    html, article = generate_page(layout, seed=0)
    assert extract_page_text(html) == article


@pytest.mark.parametrize(
    "source, texts",
    [
        ("<p> a&amp;b&nbsp;\n &lt;i&gt; &#233;&#x1F642; </p>", ["a&b <i> é🙂"]),
        (
            "<P>un<B>bro</B>ken<br>line<br> <br>next<hr>last",
            ["unbroken line", "next", "last"],
        ),
        ("<p><b>one<br><p>two</i></div> 1 < 2", ["one", "two 1 < 2"]),
        ('<p title="a > b">x<!-- <p>y -->z<![CDATA[ ]]><?php ?>', ["xz"]),
        ("<p>a<svg><path/><text>b</text></svg>c<span hidden>d</span><script>e", ["ac"]),
        (
            '<div style="display: none"><p>a</div>b<select><option>c</select><p class="',
            ["b"],
        ),
        ("&#" + "9" * 5000 + ";<!-- open", ["�"]),
    ],
    ids=[
        "references",
        "breaks",
        "unclosed",
        "comments",
        "invisible",
        "hidden",
        "cut off",
    ],
)
def test_parses_malformed_html(source, texts):
    assert [block.text for block in Page(source).blocks] == texts


def test_classifies_ambiguous_block_by_adjacent_blocks():
    text = f"<p>{RandomTextGenerator(0).prose(30)}.</p>"
    link = '<p><a href="/x">The full report.</a></p>'
    assert "report" in extract_page_text(f"<article>{text}{link}{text}</article>")
    assert "report" not in extract_page_text(
        f"<article>{text}{MENU}{link}{MENU}</article>"
    )


def test_long_deeply_nested_page_is_not_truncated():
    paragraphs = [f"Paragraph number {number} of many." for number in range(5000)]
    html = "<div>" * 5000 + "<p>".join(["<article>", *paragraphs])
    assert extract_page_text(html) == "\n".join(paragraphs)


def test_fitted_classifier_generalizes_to_unseen_layouts(spark):
    training_rows = [
        (seed, None, generate_page("semantic", seed)[0]) for seed in range(30)
    ]
    weights = fit_block_classifier(make_pages_df(spark, training_rows), sample_pages=20)
    assert weights != PRIOR_WEIGHTS
    cases = [
        (n, layout, *generate_page(layout, n))
        for layout in LAYOUTS
        for n in range(50, 55)
    ]
    cases += [
        cases[0],
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "", f"<nav>{MENU}</nav>", ""),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), weights
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*case[:2], case[3]) for case in cases
    )


def test_empty_input(spark):
    assert collect_sorted_rows(extract_main_text(make_pages_df(spark, []))) == []
