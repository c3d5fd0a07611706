"""Tests for wrapper induction on synthetic pages with known main text."""

import html
import random
import re

import pytest

from gradedesk.llm.dom import outline
from gradedesk.llm.html_extraction import extract_main_text, induce_wrappers
from gradedesk.llm.queries import page_texts
from gradedesk.llm.shapes import assign_leaf_slots, parse_shape, simple_tree_matching
from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.support import assert_same_rows, create_df, read_rows

# This markup has no semantic tags or attributes that distinguish content from boilerplate.
NON_SEMANTIC_TEMPLATE = """<div>The Daily Made-Up</div><div><a href=/>Home</a> | <a href=/{n}>Section {n}</a></div>{extra}
<div><h1>{title}</h1><div>Printed from our site</div><div>{body}</div><div>Tell your friends</div></div>
<div><div>Buy product {n}</div></div><div>All rights reserved</div>"""
SEMANTIC_TEMPLATE = """<html><head><title>Site</title><body class="has-sidebar"><form><header><h1>Site</h1></header>
<div id=cookie-note>We use cookies {n}</div><main><article><header><h1>{title}</h1></header>{body}
<div class="ad-slot">Buy {n}</div><section id=comments><article>Reader {n} says: {body}</article></section></article>
<aside>Related {n}</aside></main>{extra}<footer>Page {n}</footer></form>"""
TABLE_LAYOUT_TEMPLATE = """<table><tr><td class=l><ul><li><a href=/a>First {n}</a><li><a href=/b>Second</a></ul>
<td class=m><h1>{title}</h1>{body}<td class=r>Our partners<tr><td>Imprint</table>{extra}"""


def make_article_page(template, n):
    blocks = [
        f"Title {n}",
        *(" ".join(generate_prose(100 * n + k, 30).split()) for k in range(1 + n % 4)),
        "A shared ending.",
    ]
    extra = "<div class=box><div>Breaking</div></div>" if n % 3 == 0 else ""
    body = "".join(f"<p>{block}" for block in blocks[1:])
    return template.format(n=n, title=blocks[0], body=body, extra=extra), "\n".join(
        blocks
    )


def assert_extracted(spark, cases):
    pages_df = add_conflicting_columns(
        create_df(
            spark, [case[:3] for case in cases], "page_id long, url string, html string"
        )
    )
    actual_df = extract_main_text(pages_df, induce_wrappers(pages_df))
    assert_same_rows(
        actual_df, [(page_id, url, text) for page_id, url, _html, text in cases]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;e</p><p> </p><P>f<br/>g", "a bc d e\nf\ng"),
        (
            "&lt;p&gt; &amp;amp; &#65;&#x42; &unknown; 1 < 2",
            "<p> &amp; AB &unknown; 1 < 2",
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">kept<!-- open',
            "kept",
        ),
        (
            "<p>one <span class=ad>buy <span>it</span> now</span>two<button>Go</button><p hidden>no",
            "one two",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></p><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<p>see <a href=x>this long link</a></p><h2 id=related>Related work</h2>",
            "see this long link\nRelated work",
        ),
        (
            "<div class=left-sidebar><div class=post-header><h1>T</h1></div><p>"
            + "x" * 600,
            "T\n" + "x" * 600,
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "after", "deep\nafter"),
        ("&#" + "9" * 5000 + "; <a href='open", "\ufffd"),
    ],
    ids=[
        "spaces",
        "references",
        "scripts",
        "inline furniture",
        "implied ends",
        "links",
        "wrapped",
        "deep",
        "broken",
    ],
)
def test_parses_html_into_text_blocks(page, text):
    assert "\n".join(outline(page)[1]) == text


def test_tree_alignment_handles_inserted_sibling():
    pivot = outline("<div><div>a</div><div>b</div></div><section>c</section>")[0]
    shifted = outline(
        "<div>new</div><div><div>a</div><div>b</div></div><section>c</section>"
    )[0]
    inserted_slot, *original_slots = assign_leaf_slots(shifted, pivot)
    assert (
        original_slots == assign_leaf_slots(pivot, pivot)
        and inserted_slot not in original_slots
    )


@pytest.mark.parametrize("lengths", [(6, 9), (300, 5), (5, 300), (150, 190)])
def test_tree_matching_size_equals_reference_implementation(lengths):
    def max_matching_size(left, right):
        if left.label != right.label:
            return 0
        dp_row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row = dp_row.copy()
            for j, right_child in enumerate(right.children):
                dp_row[j + 1] = max(
                    dp_row[j],
                    prev_row[j + 1],
                    prev_row[j] + max_matching_size(left_child, right_child),
                )
        return 1 + dp_row[-1]

    def generate_shape_lines(depth, num_children):
        for _child in range(num_children):
            yield f"{depth} {rng.choice('abc')}"
            yield from generate_shape_lines(depth + 1, rng.randint(0, 3 - depth))

    rng = random.Random(0)
    trees = [
        parse_shape("\n".join(["0 root", *generate_shape_lines(1, length), "1 tail"]))
        for length in lengths
    ]
    pairs = simple_tree_matching(trees[0][0], trees[1][0])
    assert len(pairs) == max_matching_size(trees[0][0], trees[1][0]) and all(
        left.label == right.label for left, right in pairs
    )
    for side, nodes in enumerate(trees):
        paths = [pair[side].path for pair in pairs]
        assert paths == [node.path for node in nodes if node.path in paths]


def test_removes_boilerplate_after_hundreds_of_sibling_blocks(spark):
    def make_case(n, num_blocks):
        blocks = [f"Paragraph {k} of story {n}" for k in range(num_blocks)]
        page = (
            "".join(f"<div>{block}</div>" for block in blocks)
            + "<div class=tail>Tell your friends</div>"
        )
        return n, f"http://long.test/{n}", page, "\n".join(blocks)

    assert_extracted(spark, [*(make_case(n, 3) for n in range(8)), make_case(8, 300)])


def test_removes_boilerplate_with_and_without_semantic_markup(spark, as_if_large):
    templates = {
        "plain": NON_SEMANTIC_TEMPLATE,
        "marked": SEMANTIC_TEMPLATE,
        "table": TABLE_LAYOUT_TEMPLATE,
    }
    cases = [
        (n, f"http://{host}.test/{n}", *make_article_page(page, n))
        for host, page in templates.items()
        for n in range(9)
    ]
    assert_extracted(
        spark,
        [*cases, (99, "http://alone.test/", *make_article_page(SEMANTIC_TEMPLATE, 1))],
    )


def test_extraction_handles_duplicates_nulls_and_very_long_pages(spark):
    long_text = "\n".join(f"Paragraph {n}" for n in range(20_000))
    cases = [
        *[(1, "http://copies.test/", "<div>Same story</div>", "Same story")] * 3,
        *(
            (
                n,
                "http://dated.test/",
                f"<div>Day {n}</div><article>Same story</article>",
                "Same story",
            )
            for n in (2, 3)
        ),
        (
            4,
            "http://long.test/",
            "".join(f"<div>{line}</div>" for line in long_text.split("\n")),
            long_text,
        ),
        (5, "http://empty.test/", "<div>Only a frame</div><article> </article>", ""),
        (6, "http://empty.test/", None, ""),
        (None, None, "bare text", "bare text"),
        (7, "", "", ""),
    ]
    assert_extracted(spark, cases)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            page.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (*key, text := extract_article_text(page), len(text))
        for *key, page in read_rows(sample_dir, "pages")
    ]
    assert_same_rows(page_texts(spark, sample_dir), expected)
