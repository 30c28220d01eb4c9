"""Tests for main-text extraction on synthetic pages with and without semantic markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftmill.llm.extraction import extract_main_text, extract_article_text
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import make_df, collect_tuples

ONE, TWO, THREE = (prose(seed, 60) for seed in range(3))
MENU_HTML = "<ul>" + '<li><a href="/">A link to some other page</a>' * 12 + "</ul>"
COMMENTS_HTML = "".join(
    f"<div><div>reader{n}</div><p>{prose(n, 30)}</p></div>" for n in range(10, 20)
)

PAGES = {
    "semantic tags": (
        f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div class="cookie-notice">{THREE}</div>
        <article><header><h1>Title</h1><p class="byline">by someone</p></header><p>{ONE}
        <div class="ad">Buy now</div><script>write("</p><p>code")</script><!-- <p>hidden</p> -->
        <p>Short.<form><label>Subscribe</label><input></form><p>{TWO}</p>
        <section id="userComments"><article><p>{THREE * 5}</article></section></article>
        <aside>{THREE}</aside><footer>{THREE}</footer>""",
        ["Title", ONE, "Short.", TWO],
    ),
    "bare boxes": (
        f"""<div>{MENU_HTML}</div><div>We use cookies.</div><div><div><h1>Title</h1>
        <div><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>The end.</p></div></div><div>{COMMENTS_HTML}</div>
        <div><h3>About</h3><p>{prose(9, 25)}</p>{MENU_HTML}</div></div><div>Imprint</div>""",
        ["Title", ONE, "Short.", TWO, "The end."],
    ),
    "no boxes at all": (
        f"Welcome{MENU_HTML}{ONE}<br><br>{TWO}{MENU_HTML}Imprint",
        [ONE, TWO],
    ),
    "a layout table": (
        f"<table><tr><td>{MENU_HTML}<td><p>{ONE}<p>{TWO}<td>Advert<br>More<tr><td>Imprint</table>",
        [ONE, TWO],
    ),
    "a box per paragraph": (
        f"<div>Site</div><div><div>{ONE}</div><div>{TWO}</div></div><div>Imprint</div>",
        [ONE, TWO],
    ),
    "sections": (
        f"""{MENU_HTML}<div><h1>Title</h1><section><h2>A</h2><p>{ONE}</section>
        <section><h2>B</h2><p>{TWO}</section></div><p>Imprint""",
        ["Title", "A", ONE, "B", TWO],
    ),
    "two bare parts": (
        f"<div><p>{ONE}<p>Short.</div><div>Buy</div><div><p>{TWO}<p>End.</div><div><p>A<p>B</div>",
        [ONE, "Short.", TWO, "End."],
    ),
    "links in the middle": (
        f"<div><p>{ONE}</p>{MENU_HTML}<p>Last.</p></div>",
        [ONE, "Last."],
    ),
    "a suspect wrapper": (
        f'<form><div class="with-sidebar"><h1>Title</h1><p>{ONE}</div></form>',
        ["Title", ONE],
    ),
    "a suspect article": (
        f'<article class="comments-open"><h1>Title</h1></article><div id=comments>{ONE}</div>',
        ["Title"],
    ),
    "a tiny article": (f"<div>{ONE}</div><article><p>Yes.</article>", ["Yes."]),
    "references and white space": (
        "<P TITLE='a > b'> 1 &lt;b&gt; &amp;amp; caf&eacute;&#x21;\n\t<b>bo</b>ld, 2 < 3 "
        "<a href=/x/>a long link text</a><span hidden>no</span></P>",
        ["1 <b> &amp; café! bold, 2 < 3 a long link text"],
    ),
    "only furniture": (f"<nav>{ONE}</nav>{MENU_HTML}<footer>{TWO}", []),
    "cut off in a tag": (f'<p>{ONE}</p><a href="', [ONE]),
    "cut off in a script": (f"<p>{ONE}<script>{TWO}", [ONE]),
    "a huge number": ("&#" + "9" * 5000 + ";", ["�"]),
    "deep nesting": ("<div><b>" * 20_000 + ONE + "</i>" * 20_000, [ONE]),
    "very long": ("<article>" + f"<p>{ONE}" * 5000, [ONE] * 5000),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(name):
    html, expected_lines = PAGES[name]
    assert extract_article_text(html).splitlines() == expected_lines


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <p> </p> <a> <div> </div> <li> <h1> <!-- ' = x &".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_article_text(" ".join(fragments)).splitlines()
    )


def test_extracts_text_for_every_row_and_preserves_other_columns(spark):
    rows = [(1, None), (2, ""), (3, "<p>Hello"), (3, "<p>Hello"), (None, "plain")]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string, text int", rows)
    )
    expected = [(None, "plain"), (1, ""), (2, ""), (3, "Hello"), (3, "Hello")]
    extracted = collect_tuples(extract_main_text(pages_df), "page_id", "text", "kept_0")
    assert extracted == [(*row, "extra") for row in expected]
