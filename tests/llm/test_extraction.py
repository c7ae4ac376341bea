"""Tests for wrapper induction and main text extraction. All pages and comments are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termwise.llm import jobs
from termwise.llm.extraction import (
    describe_wrappers,
    extract_main_text,
    extract_wrapper_texts,
)
from termwise.llm.markup import Text, tokenize
from termwise.llm.wrappers import SLOT, infer_wrapper
from termwise.operators.shapes import create_local_table
from tests.llm.corpora import random_prose

LAYOUTS = {
    "semantic": """<!doctype html><html><head><title>{title}</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><h1>The Site</h1></header><nav>{links}</nav>
        <div id="cookieNotice">{noise}</div><main><article><header><h1>{title}</h1></header>
        {body}<div class="ad-slot">{noise}</div><form><p>{noise}</p></form>
        <section><article>{comments}</article></section></article></main>
        <aside>{noise}</aside><script>var a = "</p>";</script><footer>{noise}</footer>""",
    "named": """<form id="page"><div class="menu">{links}</div><main><h1>{title}</h1>
        <div class="post-body">{body}</div><div id="comments">{comments}</div></main>
        <div class="sidebar">{noise}</div></form>""",
    "obscure": """<div class="xq">{links}</div><div class="kz"><h1>{title}</h1>
        <div class="vb">{body}<div class="tt">Please support our work.</div></div>
        <div class="rr">{comments}</div></div><div class="ww">All pages end like this.</div>""",
    "unmarked": """<div class="text-and-sidebar"><article><h1>{title}</h1><div class="vb">{body}
        </div><div class="rr"><h3>{noise}</h3>{comments}</div></article></div>""",
    "bare": """<div>{links}</div><div><h1>{title}</h1>{body}</div><div>Imprint and terms</div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>Imprint</table>""",
}


def render_page(layout, rng):
    title, *paragraphs = random_prose(rng, rng.randint(4, 8)).split("\n")
    comments = (
        f'<div class="c"><b>reader</b><p>{random_prose(rng, 1)}</p></div>'
        for _ in range(9)
    )
    links = "".join(f"<li><a href='/'>{random_prose(rng, 1)}</a>" for _ in range(9))
    page_html = layout.format(
        title=title,
        body="".join(
            f"<p>{paragraph}" + rng.choice(["</p>", ""]) for paragraph in paragraphs
        ),
        links=f"<ul>{links}</ul>",
        noise=random_prose(rng, 2),
        comments="".join(list(comments)[: rng.randint(0, 9)]),
    )
    return page_html, " ".join([title, *paragraphs])


def make_pages_df(spark, rows):
    return create_local_table(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    rng = random.Random(13)
    pages, articles = zip(*(render_page(LAYOUTS[layout], rng) for _ in range(8)))
    assert extract_wrapper_texts(infer_wrapper(pages)) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named", "bare", "table"])
def test_extracts_article_from_single_page_host(layout):
    page, article = render_page(LAYOUTS[layout], random.Random(14))
    assert extract_wrapper_texts(infer_wrapper([page])) == [article]


def test_article_includes_lead_and_all_sections():
    page = """<div id=header><h1>Site</h1></div><div class=a><div class=b>before</div><h1>Title</h1>
        <div class=c>Lead.</div><section class=d><p>The longest part of all.</section>
        <table><tr><td>cell</table><section class=e><p>More.</section><div class=f>after</div>"""
    assert extract_wrapper_texts(infer_wrapper([page])) == [
        "Title Lead. The longest part of all. cell More."
    ]


@pytest.mark.parametrize(
    ("title", "lead"), [("Title {}", "Lead."), ("Title", "Lead {}.")]
)
def test_preserves_text_shared_by_reprints_and_revisions(title, lead):
    page = f"<article><h1>{title}</h1><p>{lead}</p><blockquote>A quotation.</blockquote></article>"
    texts = extract_wrapper_texts(infer_wrapper(map(page.format, range(9))))
    assert texts == list(map(f"{title} {lead} A quotation.".format, range(9)))


def test_infers_slots_and_optional_and_repeated_groups_from_mismatches():
    pages = [
        "<h1>Books</h1><h2>Ann</h2><dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><h2>Bo</h2><address>here</address><dl><dt>c<dd>d<dt>e<dd>f</dl>",
    ]
    expected = "<h1>'Books'</><h2>#text</>(<address>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</>"
    assert str(infer_wrapper(pages)) == str(infer_wrapper(pages[::-1])) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a<b>b</b> &amp;lt;\n&#233;<br>c <!-- <p>no --> 1 < 2",
            "ab &lt; \u00e9 c 1 < 2",
        ),
        ("<P title='a>b'>x<span class=ad>y<span>z</span>z</span> w", "x w"),
        ("<p>cut off <a href='", "cut off"),
        ("<p>open<script>never closed", "open"),
        ("<p>see<a href=/x/>here</a><div class=ad data-to=/x/>no</div>", "seehere"),
        ("only text", "only text"),
        ("<nav>menu</nav><article></article>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;", "\ufffd A"),
        ("<p>a</p><svg><title/></svg><iframe src='x'/><p>b", "a b"),
        ("<p>a</p><script src=/x/>no</script><p>b", "a b"),
        ("<main><p>a</p><video>no</video><p style='Visibility: Hidden'>no", "a"),
        ("<article class='post category-social'><p>a</article><div>no</div>", "a"),
        ("<main><h2 id=social-history>a</h2><p>b<h2 id=comments>no</h2>", "a b"),
    ],
    ids=range(14),
)
def test_handles_malformed_and_unusual_markup(page, text):
    assert extract_wrapper_texts(infer_wrapper([page])) == [text]


@pytest.mark.parametrize("depth", [99, 120, 3_000])
@pytest.mark.parametrize(
    "page",
    [
        "{down}<nav>no</nav><p>a</p><div class=ad><p>no</div><p>b</p><aside>no</aside>",
        "<div><article><p>a</p>{down}{up}<p>b</p></article></div><div>other</div>",
        "{down}<p>a</p><div class=comments>{down}<p>no</p>{up}no</div><p>b",
        "{down}<form>{down}<h1>a</h1><div class=ad>no</div><p>b",
    ],
    ids=["furniture", "end tags", "deep furniture", "wrapped article"],
)
def test_handles_deeply_nested_tags(page, depth):
    page = page.format(down="<div>" * depth, up="</div>" * depth)
    assert extract_wrapper_texts(infer_wrapper([page, page])) == ["a b", "a b"]


FRAGMENTS = "<p> </p> <div> </div> <li> <h2> </h2> <dt> <dd> <article> <nav> <a> <br> x y".split()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
def test_binds_each_text_token_to_exactly_one_slot(pages):
    wrapper = infer_wrapper(pages)
    slots = [node for node in wrapper.walk() if node.tag is SLOT]
    bindings = sorted(
        (page, *text) for slot in slots for page, text in zip(slot.pages, slot.texts)
    )
    tokens = [
        (n, *token)
        for n, page in enumerate(pages)
        for token in enumerate(tokenize(page))
    ]
    assert bindings == [token for token in tokens if isinstance(token[-1], Text)]
    assert len(extract_wrapper_texts(wrapper)) == len(pages)


def test_splits_skewed_host_and_handles_edge_case_rows(spark):
    rng = random.Random(15)
    rendered_pages = [render_page(LAYOUTS["semantic"], rng) for _ in range(40)]
    rows = [
        (n, f"https://Hot.example/{n}", *page) for n, page in enumerate(rendered_pages)
    ]
    rows += [rows[0], (None, None, "<p>\U0001f393", "\U0001f393"), (41, "::", None, "")]
    rows += [
        (42, "", "", ""),
        (43, "//long.example", "<p>w" * 20_000, " ".join("w" * 20_000)),
    ]
    pages_df = make_pages_df(spark, [row[:3] for row in rows])
    pages_df = pages_df.withColumns({"text": lit(1), "host": lit(2), "part": lit(3)})
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    actual = map(tuple, extract_main_text(pages_df, part_pages=10).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    parts = (
        describe_wrappers(pages_df, part_pages=10)
        .filter("host = 'hot.example'")
        .collect()
    )
    assert len(parts) > 2 and sum(part.n_pages for part in parts) == 41


@pytest.mark.parametrize("part_pages", [1, 7, 50, 1_000])
def test_detects_unmarked_boilerplate_across_entire_host(spark, part_pages):
    notices_by_host = {
        "rare": ["Closed on Monday."] * 3 + [None] * 148,
        "rotating": [f"Buy item {n % 30}." for n in range(120)],
        "twice": ["Closed on Monday."] * 2 + [None] * 58,
    }
    rng, rows, expected = random.Random(16), [], {}
    for host, notices in notices_by_host.items():
        for notice in notices:
            notice_html = f'<div class="tt">{notice}</div>' if notice else ""
            layout = (
                '<div class="kz"><h1>{title}</h1><div class="vb">{body}' + notice_html
            )
            page, article = render_page(layout, rng)
            expected[len(rows)] = (
                f"{article} {notice}" if notice_html and host == "twice" else article
            )
            rows.append((len(rows), f"https://{host}.example/{len(rows)}", page))
    result_df = extract_main_text(make_pages_df(spark, rows), part_pages)
    assert dict(result_df.select("page_id", "text").collect()) == expected


@pytest.mark.parametrize("part_pages", [2, 1_000])
def test_keeps_shared_subheadings_and_removes_boilerplate(spark, part_pages):
    rows, expected = [], {}
    for n in range(40):
        heading = "Background " * (n < 20)
        body = f"<p>Lead {n}.</p><h2>{heading}</h2><p>Story {n}.</p>"
        boilerplate = "<h3>Support us</h3><p>Every gift helps.</p>"
        rows.append(
            (n, f"//a.example/{n}", f"<article><h1>Title {n}</h1>{body}{boilerplate}")
        )
        expected[n] = f"Title {n} Lead {n}. {heading}Story {n}."
    result_df = extract_main_text(make_pages_df(spark, rows), part_pages)
    assert dict(result_df.select("page_id", "text").collect()) == expected


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_job_extracts_all_articles(spark, small_dir):
    expected = {}
    for page in spark.read.parquet(jobs.table_path(small_dir, "pages")).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        dict(
            jobs.extract_page_texts(spark, small_dir)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )
