"""Test article extraction from templated pages, and tree matching against the textbook algorithm."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.dom import parse_html
from ledgerloom.llm.extraction import extract_main_text
from ledgerloom.llm.wrappers import Slot, Wrapper, match_trees
from tests.llm.samples import (
    PAGE_SCHEMA,
    collect_sorted_by_id,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, table

FRAGMENTS = "<div> </div> <p> </p> <h1> <article> </article> <li> <header> </header> <main> <a x y &".split()
MENU = '<a href="/">Home</a> <a href="/about">About us</a>'
LEGAL_DISCLAIMER = (
    "Everything on this site is offered as it is, without any promise at all. " * 12
)
# These layouts have no semantic tags or class names, so the article can only be found by comparing pages.
NON_SEMANTIC_LAYOUTS = [
    "<div>{menu}</div><div><p>{advert}</p></div><div><h1>{title}</h1>{body}</div>{remarks}<div><p>{legal}</p></div>",
    '<div class="q"><h1>The Site</h1><p>{legal}</p></div><div class="k"><h1>{title}</h1><div class="t">{body}'
    '<div class="z">Pass this on!</div></div></div><div class="u">{remarks}</div>',
    "<table><tr><td>{menu}<br>{legal}<td><h2>{title}</h2>{body}<p>Thanks for reading.<td><p>{advert}</table>",
    '<div class="a"><h1>{title}</h1>{body}<ul><li><a href="/next">{advert}</a></ul></div><div class="b">{legal}</div>',
    '<div><h1>{title}</h1><div class="r">{slogan}</div>{body}</div>',
    '<div class="c1"><p>{advert}</div><h1>{title}</h1><div class="c2">{body}</div><div class="c3">{remarks}</div>',
    '<div class="box"><p>{advert}</div><div class="box"><h2>{title}</h2>{body}</div><div class="box">{chatter}</div>',
    "<div><h2>{title}</h2><div><div>{body}</div></div><div><div>{body}</div></div></div><div><p>{advert}</div>",
    "<section><h1>{title}</h1>{body}</section><section><h2>What others say</h2>{chatter}</section>",
]
SEMANTIC_LAYOUTS = [
    "<header><h1>The Site</h1>{menu}</header><main><article><header><h1>{title}</h1>by {advert}</header>{body}"
    '<span class="ad-slot">{advert}</span><section id="comments">{remarks}</section></article></main><aside>{legal}',
    '<form><div class="page has-sidebar"><div class="cookieNotice">{legal}</div><div><h1>{title}</h1>{body}{body}</div>'
    '<div role="complementary">{advert}</div><p hidden>{advert}</p></div></form>',
]


def render_layout(layout, rng):
    title = generate_prose(rng, 8)
    paragraphs = [
        generate_prose(rng, rng.randint(40, 70)) for _ in range(rng.randint(3, 6))
    ]
    comments = "".join(
        f"<div><p>{generate_prose(rng, 40)}</p></div>" for _ in range(rng.randrange(12))
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments = f"<div>{comments}</div>"
    boilerplate = {
        "advert": generate_prose(rng, 20),
        "slogan": rng.choice(["Buy this now.", "Try that today."]),
    }
    boilerplate["chatter"] = "".join(f"<p>{generate_prose(rng, 50)}" for _ in range(8))
    page = layout.format(
        menu=MENU,
        legal=LEGAL_DISCLAIMER,
        title=title,
        body=body,
        remarks=comments,
        **boilerplate,
    )
    return page, "\n".join([title, *paragraphs * layout.count("{body}")])


def main_texts(pages):
    return Wrapper([parse_html(page) for page in pages]).main_texts()


def reference_tree_matching(left, right):
    if left.label != right.label:
        return 0
    scores = [[0] * (len(right.children) + 1) for _ in range(len(left.children) + 1)]
    for i, left_child in enumerate(left.children):
        for j, right_child in enumerate(right.children):
            scores[i + 1][j + 1] = max(
                scores[i][j + 1],
                scores[i + 1][j],
                scores[i][j] + reference_tree_matching(left_child, right_child),
            )
    return 1 + scores[-1][-1]


FORESTS = st.recursive(
    st.just([]),
    lambda children: st.lists(
        st.builds(Slot, st.sampled_from("abc"), children), max_size=6
    ),
)


@settings(max_examples=300, deadline=None)
@given(FORESTS, FORESTS)
def test_simple_tree_matching(left, right):
    def count_matched_nodes(matching):
        return 1 + sum(
            count_matched_nodes(child_matching) for *_, child_matching in matching
        )

    score, matching = match_trees(Slot("root", left), Slot("root", right))
    assert (
        score
        == count_matched_nodes(matching)
        == reference_tree_matching(Slot("root", left), Slot("root", right))
    )


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS + SEMANTIC_LAYOUTS)
def test_extracts_article_from_varying_slot(layout):
    pages, articles = zip(*(render_layout(layout, random.Random(n)) for n in range(8)))
    assert main_texts(pages) == list(articles)


@pytest.mark.parametrize("copies", [1, 6])
@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
def test_extracts_article_from_single_or_duplicated_page(layout, copies):
    page, article = render_layout(layout, random.Random(1))
    assert main_texts([page] * copies) == [article] * copies


def test_near_duplicates_keep_shared_paragraphs():
    shared = generate_prose(random.Random(3), 80)
    pages = [f"<article><p>{shared}<p>edition {n}</article>" for n in range(7)]
    assert main_texts(pages) == [f"{shared}\nedition {n}" for n in range(7)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; &#x1F600;&nbsp; b\n\tc<b>d</b> 1 < 2", "a &lt; 😀 b cd 1 < 2"),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><P title="a>b">a<br>b<p><i>c',
            "a\nb\nc",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre> e\n f</pre></article>",
            "a\nb\nc\nd\ne f",
        ),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        ("<p>&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("</div>bare <style>p {}", "bare"),
        ("<div>" * 20_000 + "deep" + "<span>" * 20_000 + "</b>" * 2_000, "deep"),
    ],
    ids=range(7),
)
def test_handles_valid_and_malformed_markup(page, text):
    assert main_texts([page]) == [text]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), max_size=4))
def test_wrapper_handles_arbitrary_tag_sequences(pages):
    assert len(main_texts(map(" ".join, pages))) == len(pages)


def test_extracts_articles_from_sample_data(spark, data_dir):
    for page, row in zip(
        read_sample_rows(data_dir, "pages"),
        collect_sorted_by_id(queries.main_text(spark, data_dir)),
        strict=True,
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        assert tuple(row) == (page["page_id"], page["url"], text, len(text))


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_host_and_edge_case_rows():
    rng = random.Random(4)
    hosts = ["https://hot.example/"] * 200 + [
        "http://user@Cold.example:81/",
        "//cold.example?x",
    ] * 4
    rows = [
        (n, f"{host}{n}", *render_layout(NON_SEMANTIC_LAYOUTS["hot" in host], rng))
        for n, host in enumerate(hosts)
    ]
    rows += [rows[0], (None, None, None, ""), (-1, "", "", "")]
    rows += [(-2, "long", "<p>a b" * 50_000, "\n".join(["a b"] * 50_000))]
    result_df = extract_main_text(
        with_conflicting_columns(table(PAGE_SCHEMA, [row[:3] for row in rows])),
        cohort_pages=30,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extract_main_text(table(PAGE_SCHEMA, [])).collect() == []


def extract_single_host_texts(pages, cohort_pages):
    rows = [(n, f"https://hot.example/{n}", page) for n, page in enumerate(pages)]
    return [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(table(PAGE_SCHEMA, rows), cohort_pages)
        )
    ]


@pytest.mark.parametrize("cohort_pages", [1, 8, 64, 1_000])
def test_extracts_rare_layout_on_skewed_host_for_any_cohort_size(cohort_pages):
    rng = random.Random(5)
    pages, articles = zip(
        *(render_layout(NON_SEMANTIC_LAYOUTS[n % 128 == 0], rng) for n in range(640))
    )
    assert extract_single_host_texts(pages, cohort_pages) == list(articles)


@pytest.mark.usefixtures("as_if_large")
def test_cohort_extraction_matches_single_wrapper_per_host():
    rng = random.Random(6)
    pages = [
        render_layout(rng.choice(NON_SEMANTIC_LAYOUTS + SEMANTIC_LAYOUTS), rng)[0]
        for _ in range(150)
    ]
    # Add synthetic malformed markup.
    pages += [" ".join(rng.choices(FRAGMENTS, k=25)) for _ in range(150)]
    pages += pages[:20]
    assert extract_single_host_texts(pages, 3) == main_texts(pages)


def test_aligns_page_with_shifted_elements_across_cohorts():
    layout = (
        "<div><div><p>"
        + "{legal}" * 5
        + "</p></div></div><div><section>{body}</section></div>"
    )
    rng = random.Random(7)
    pages, articles = zip(
        *(
            render_layout("<div>{menu}</div>" * (n == 0) + layout, rng)
            for n in range(12)
        )
    )
    assert extract_single_host_texts(pages, 1) == [
        article.partition("\n")[2] for article in articles
    ]
