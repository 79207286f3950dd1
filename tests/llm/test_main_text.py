import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import queries
from ratecast.llm.html_blocks import parse_blocks
from ratecast.llm.main_text import (
    extract_main_text,
    compute_path_scores,
    html_to_main_text,
    smooth_path_scores,
)
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect, read_rows

# All pages, including their reader comments, are synthetic.
A, B, C = (
    f"{generate_text(seed, 25)}, {generate_text(-seed, 20)}. {generate_text(seed + 9, 15)}."
    for seed in (1, 2, 3)
)
ASIDE = f"{generate_text(4, 12)}."
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
MENU = '<div class="j"><a href="/">Home</a> | <a href="/news">News</a></div>'
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article><header><h1>Title</h1><p>By someone"
        f"</header>{BODY}<aside>{A}</aside><footer>{ASIDE}</footer></article>"
        f'<section id="comments"><article><p>{A} {B}</p></article></section></main><footer>{ASIDE}</footer>',
        ["Title", A, B, C],
    ),
    "named divs": (
        f'<div class="page has-sidebar"><div class="cookieBanner">{A}</div><div class="post"><h2>Title</h2>{BODY}'
        f'<div class="ad-slot">{ASIDE}</div><form><label>Mail</label><button>Send</button></form></div>'
        f'<div id="sidebar"><p>{B}</p></div></div>',
        ["Title", A, B, C],
    ),
    "meaningless names": (
        f'<div class="x"><ul>{LINKS}</ul></div><div class="y"><h1>Title</h1><div class="z">{BODY}</div></div>'
        f'<div class="q"><div><p>{ASIDE}</p></div><div><p>{ASIDE}</p></div></div><div class="w">{ASIDE}</div>',
        ["Title", A, B, C],
    ),
    "no names at all": (
        f"<div><ul>{LINKS}</ul></div><div><p>{ASIDE}</p></div><div><h1>Title</h1>{BODY}</div><div><p>{ASIDE}</p></div>",
        ["Title", A, B, C],
    ),
    "unnamed comments that outweigh the article": (
        f'<div class="k"><h1>Title</h1><p>{A}<p>{B}</div><div class="m"><h3>9 replies</h3>'
        + f'<div class="n"><div><a href="/u">someone</a> wrote</div><p>{C}</p></div>'
        * 9
        + "</div>",
        ["Title", A, B],
    ),
    "misleading names": (
        f'<article class="comments-open"><h2 id="related-work">Related work</h2>{BODY}</article>',
        ["Related work", A, B, C],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>{ASIDE}</table>",
        [A, B, C],
    ),
    "a form around everything": (
        f"<form><ul>{LINKS}</ul><div><h1>Title</h1>{BODY}</div></form>",
        ["Title", A, B, C],
    ),
    "short blocks within the article": (
        f"<div><p>{A}<h2>Part</h2><ul><li>one<li>two</ul><blockquote>Quote</blockquote><table><tr><td>1<td>2</table>"
        f"<pre>a  = <span class=comment>1</span></pre><p>{B}<p>End<ul>{LINKS}</ul></div>",
        [A, "Part", "one", "two", "Quote", "1", "2", "a = 1", B, "End"],
    ),
    "an article in sections": (
        f"<div><h1>Title</h1><section><h2>One</h2><p>{A}<p>{B}</section><section><h2>Two</h2><p>Brief.</section>"
        f"<section><h2>Three</h2><p>{C}</section></div><div>{ASIDE}</div>",
        ["Title", "One", A, B, "Two", "Brief.", "Three", C],
    ),
    "markup and references": (
        '<title>T</title><script>x = "<p>no</p>"</script><style>p {}</style><!-- <p>no --><article><p>  A &amp;amp;\n'
        'B&nbsp;&#233;&#x1F642; &lt;i&gt; un<b>brok</b>en<br>line <a href="/">link</a><span hidden>no</span></article>',
        ["A &amp; B é🙂 <i> unbroken line link"],
    ),
    "a tiny article beside a long advert": (
        f"<div>{A}</div><article><h1>Hi</h1><p>Yes.</p></article>",
        ["Hi", "Yes."],
    ),
    "the body beside an article of headline and lead": (
        f'{MENU}<article><h1>Title</h1><p>Lead.</article><div class="k">{BODY}</div><div class="m">{ASIDE}</div>',
        ["Title", "Lead.", A, B, C],
    ),
    "the same in a main element, with a longer opening": (
        f"<main><article><h1>Title</h1><h2>Sub</h2><p>Lead.<p>More.</article><div>{BODY}</div></main><p>{ASIDE}",
        ["Title", "Sub", "Lead.", "More.", A, B, C],
    ),
    "unnamed boilerplate in the article": (
        f'<article><h1>Title</h1><p>{A}</p><div class="k">Story goes on below</div><p>{B}<p>End.</p>'
        '<div class="m"><p>Follow us</p></div><div>Print this page</div></article>',
        ["Title", A, B, "End."],
    ),
    "short content in the article's boxes": (
        f'<article><h1>Title</h1><div class="k">Lead.</div><div><p>{A}</div><div class="n"><p>Note.</div>'
        f'<div><p>{B}</div><div><p>Brief.</div><div class="m"><table><tr><td><div>1</div><td>2</table></div></article>',
        ["Title", "Lead.", A, "Note.", B, "Brief.", "1", "2"],
    ),
    "a form around everything, without a headline": (
        f"<form><ul>{LINKS}</ul><div>{BODY}</div></form>",
        [A, B, C],
    ),
    "a frame named after its sidebar": (
        f'{MENU}<div class="content-sidebar-wrap"><div class="post"><h2>Title</h2>{BODY}</div>'
        f'<div class="sidebar"><p>{ASIDE}</div></div>',
        ["Title", A, B, C],
    ),
    "such a frame, outweighed by comments": (
        f'{MENU}<div class="layout-sidebar-right"><article><h1>Title</h1><p>{A}</article></div>'
        f'<div id="comments-container">{BODY * 4}</div>',
        ["Title", A],
    ),
    "a lesser heading in the article's header": (
        f"<article><header><h2>Title</h2><p>By someone</header>{BODY}</article>",
        ["Title", A, B, C],
    ),
    "comments as articles in the article": (
        f"<article><h2>Title</h2><p>{A}<section>{f'<article>{BODY}</article>' * 3}</section></article>",
        ["Title", A],
    ),
    "teasers as articles beside the article": (
        "<main><article><h1>Title</h1><p>Brief.</article>"
        + f'<article><h3><a href="/next">Teaser</a></h3><p>{A}</article>' * 6
        + "</main>",
        ["Title", "Brief."],
    ),
    "hundreds of unnamed comments in deeper boxes": (
        f'<div class="k"><h2>Title</h2><p>{A}</div><ol class="m">'
        + f'<li><div class="n"><a href="/u">someone</a> on 3 May</div><div class="o"><p>{C}</div>'
        * 300
        + "</ol>",
        ["Title", A],
    ),
    "a box around each paragraph": (
        f'{MENU}<div class="k"><h1>Title</h1><div><p>{A}</div><div><p>{B}</div><div><p>Brief.</div></div>'
        f'<div class="m">{ASIDE}</div>',
        ["Title", A, B, "Brief."],
    ),
    "divs as paragraphs": (
        f'<div class="k"><h1>Title</h1><div class="t">{A}</div><div class="t">{B}</div><ul><li>one<li>two</ul></div>'
        f'<div class="m">{ASIDE}</div>',
        ["Title", A, B, "one", "two"],
    ),
    "a lead before the sections and a short last one": (
        f'<div class="k"><h1>Title</h1><p>Lead.<section><h2>One</h2>{BODY}</section>'
        "<section><h2>Two</h2><ul><li>last</ul></section></div>",
        ["Title", "Lead.", "One", A, B, C, "Two", "last"],
    ),
    "bare text in a cell beside a menu": (
        f'<table><tr><td><a href="/">Home</a> | <a href="/news">News</a><td>{A}<br><br>{B}</table>',
        [f"{A} {B}"],
    ),
    "an empty article beside an advert": (
        f'{MENU}<div class="ad-container">{A}</div><article></article>',
        [],
    ),
    "deeply nested lists": ("<ul><li>one, two." * 8000, ["one, two."] * 8000),
    "a comment that never ends": (f"{BODY}{'<!-- <p>no ' * 50_000}", [A, B, C]),
    "only furniture": (f"<nav>{A}</nav><ul>{LINKS}</ul><footer>{B}</footer>", []),
    "plain text": ("just words", ["just words"]),
    "deep nesting": (f"{'<div><b>' * 5000}{BODY}", [A, B, C]),
    "a very long article": (f"<article>{BODY * 3000}</article>", [A, B, C] * 3000),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_content(name):
    page, expected = PAGES[name]
    assert html_to_main_text(f"<!DOCTYPE html><html><body>{page}</body></html>").split(
        "\n\n"
    ) == (expected or [""])


@pytest.mark.parametrize(
    "stump",
    ['<a href="/ne', "</p", "<a " * 50_000],
    ids=["start tag", "end tag", "many tags"],
)
def test_strips_truncated_trailing_tag(stump):
    assert html_to_main_text(f"<article><p>{A} {stump}") == A


def test_smoothing_boosts_heading_between_paragraphs_more_than_distant_notice():
    _, blocks = parse_blocks(
        f"<div><p>{A}<h2>Some words</h2><p>{B}</div><section><div><div>Some words"
    )
    raw_scores = compute_path_scores(blocks)
    smoothed_scores = smooth_path_scores(blocks, raw_scores)
    paragraph, heading, _, notice = (block.element.path for block in blocks)
    assert (
        raw_scores[paragraph] > 5 * raw_scores[heading]
        and raw_scores[heading] == raw_scores[notice]
    )
    assert (
        smoothed_scores[paragraph]
        > smoothed_scores[heading]
        > 2 * smoothed_scores[notice]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&\"' x.",
                "<![",
                "<!--",
                "&#99999999999;",
                "<a href>",
                *(
                    f"<{end}{tag}>"
                    for tag in "p div li td table h1 main article header form svg script".split()
                    for end in ("", "/")
                ),
            ]
        )
    ).map("".join)
)
def test_arbitrary_markup_produces_trimmed_blocks(page):
    text = html_to_main_text(page)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_null_empty_and_duplicate_pages_and_conflicting_column(spark):
    rows = [(1, None, 7), (2, "", 7), *[(None, "<p>🙂 é", 7)] * 2]
    pages_df = spark.createDataFrame(rows, "page_id int, html string, text int")
    actual = sorted(
        (row["text"], row["n_chars"]) for row in collect(extract_main_text(pages_df))
    )
    assert actual == [("", 0), ("", 0), ("🙂 é", 3), ("🙂 é", 3)]


def test_page_main_texts_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(
                html.unescape(part.replace("<b>", "").replace("<br>", " ")).split()
            )
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)
