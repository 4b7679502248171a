"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import main_text
from orderlens.llm.main_text import BoilerplateRules, PageCohort, extract_main_text
from orderlens.llm.page_body import PageLayout
from orderlens.llm.suffix_array import find_distinct_substrings, build_suffix_array
from tests.comparison import assert_same_rows, fetch_sql_rows, get_physical_plan
from tests.llm.corpus import generate_prose, table, with_extra_columns

HTML_FRAGMENTS = [
    "<p>",
    "<nav>",
    "<article>",
    "</div>",
    "<![x",
    "<!--",
    "-->",
    "&#",
    "9" * 4400,
    "a ",
]


def extract_page_texts(*pages):
    cohort = PageCohort(list(map(PageLayout.read, pages)), BoilerplateRules())
    return cohort.main_texts(
        cohort.substring_counts(np.ones(len(pages)), is_whole_host=True)
    )


def article(seed):
    return [
        generate_prose((seed, "title"), 6),
        generate_prose((seed, 1), 40),
        generate_prose((seed, 2), 25),
        f"End{seed}.",
    ]


def make_unmarked_page(blocks, site="site", advert=0):
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    header, sidebar, footer = (
        generate_prose((site, section), 70) for section in ("top", advert, "bottom")
    )
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks)
    return f"<body><div>{header}</div><div>{paragraphs}<div>{sidebar}</div></div><p>{footer}</p></body>"


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab", max_size=14), min_size=1, max_size=5), st.integers(1, 6))
def test_suffix_array_matches_brute_force(sequences, width):
    joined = "".join(sequences)
    tokens = np.array(list(map(ord, joined)), np.uint64)
    suffix_array, _ = build_suffix_array(tokens, width)
    prefixes = [joined[start : start + width] for start in suffix_array]
    assert prefixes == sorted(prefixes)

    expected = Counter(
        substring
        for sequence in sequences
        for substring in {
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        }
    )
    lengths = np.array(list(map(len, sequences)))
    starts, (counts,) = find_distinct_substrings(
        tokens, lengths, width, [np.ones(len(sequences))]
    )
    actual = [
        (joined[start : start + width], count) for start, count in zip(starts, counts)
    ]
    assert actual == sorted(expected.items())


@pytest.mark.parametrize("count", [2, 12])
def test_detects_boilerplate_by_repetition_alone(count):
    pages = [make_unmarked_page(article(n), advert=n // 2) for n in range(count)]
    assert extract_page_texts(*pages) == ["\n".join(article(n)) for n in range(count)]


def test_extracts_unique_blocks_from_paragraph_only_pages():
    def make_page(n):
        blocks = [
            generate_prose(("menu", n // 2), 9),
            *article(n),
            generate_prose(("advert", n % 5), 30),
        ]
        return "".join(f"<p>{block}</p>" for block in blocks)

    assert extract_page_texts(*map(make_page, range(10))) == [
        "\n".join(article(n)) for n in range(10)
    ]


def test_preserves_duplicate_articles_shared_quotations_and_empty_bodies():
    quotation = generate_prose("quotation", 30)
    bodies = [
        article(0),
        article(0),
        *([*article(n), quotation] for n in (1, 2)),
        article(3),
        [],
    ]
    pages = [
        f"{make_unmarked_page(body)}<nav>{index}</nav>"
        for index, body in enumerate(bodies)
    ]
    assert extract_page_texts(*pages) == list(map("\n".join, bodies))


def test_removes_boilerplate_inside_article_element():
    boilerplate = generate_prose("plea", 20)
    pages = [
        f"<article><h1>{n}</h1><p>{generate_prose(n)}<p>{boilerplate}</article>"
        for n in range(6)
    ]
    assert extract_page_texts(*pages) == [f"{n}\n{generate_prose(n)}" for n in range(6)]


def test_preserves_text_when_all_host_pages_are_near_duplicates():
    pages = [
        f"<article><h1>{generate_prose(0, 9)}</h1><p>{generate_prose(1)}<p>{n}</article>"
        for n in range(6)
    ]
    assert extract_page_texts(*pages) == [
        f"{generate_prose(0, 9)}\n{generate_prose(1)}\n{n}" for n in range(6)
    ]


def test_removes_non_repeated_boilerplate_using_markup():
    page = """<html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
        <div id="cookieNotice">We bake.</div>
        <article><header><h1>Fish &amp; chips</h1></header>
        <p>One <b>bo</b>ld\n\t line&#33;<span hidden>no<span>no</span>no</span><br>Next
        <p class="ad">Buy<p>caf&eacute; &lt;3<!-- no --> <a href=x>link</a>
        <ul><li>first<li>second</ul><form><label>Name</label></form>
        <section class="comments"><p>Reader</section><article>Reply</article></article>
        <div>Stray</div><aside>Aside</aside><footer>Foot"""
    assert extract_page_texts(page) == [
        "Fish & chips\nOne bold line!\nNext\ncafé <3 link\nfirst\nsecond"
    ]


def test_removes_unmarked_teasers_and_comments_but_keeps_article_sections():
    def make_page(n):
        title, first, second, last = article(n)
        comments = "".join(
            f"<div class=c><p>{generate_prose((n, 'reader', k), 20)}</div>"
            for k in range(5)
        )
        return f"""<div class=a><p>{generate_prose((n, "teaser"), 20)}</div><div class=m><h1>{title}</h1>
            <div class=s><p>{first}</p><div class=x>Advertisement</div></div>
            <div class=s><p>{second}</div><p>{last}</p><ul><li><a href=/>{generate_prose((n, "link"), 8)}</a>
            </ul><div class=z>{comments}</div></div>"""

    assert extract_page_texts(*map(make_page, range(6))) == [
        "\n".join(article(n)) for n in range(6)
    ]


def test_preserves_main_text_when_form_wraps_whole_page():
    assert extract_page_texts("<form><nav>Menu</nav><h1>Title</h1><p>Text</form>") == [
        "Title\nText"
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS) | st.text("<>&/!=\"' ap;#x", max_size=6)
    ).map("".join)
)
def test_malformed_html_yields_whitespace_normalized_text(page):
    (text,) = extract_page_texts(page)
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


@pytest.mark.parametrize(("is_blinded", "least_share"), [(False, 1), (True, 0.97)])
def test_exact_match_rate_on_generated_pages(large_dir, is_blinded, least_share):
    """When `is_blinded` is set, plain ``div`` elements replace all semantic tags and classes."""

    def extract_expected_text(page):
        article_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", article_html)
        )
        return "\n".join(filter(None, blocks))

    def maybe_mask_markup(page):
        return (
            re.sub("<(/?)(nav|article|footer|div).*?>", r"<\1div>", page)
            if is_blinded
            else page
        )

    pages_by_host = fetch_sql_rows(
        "SELECT list(html) FROM pages GROUP BY split_part(url, '/', 3)", large_dir
    )
    exact_matches = [
        text == extract_expected_text(page)
        for (pages,) in pages_by_host
        for page, text in zip(pages, extract_page_texts(*map(maybe_mask_markup, pages)))
    ]
    assert np.mean(exact_matches) >= least_share


def test_detects_boilerplate_per_host_and_across_cohorts(spark):
    """Each advert appears on only two pages of the large host."""
    rows = [
        (n, "http://hot.test/", make_unmarked_page(article(n), advert=n // 2))
        for n in range(300)
    ]
    expected = [(page_id, url, "\n".join(article(page_id))) for page_id, url, _ in rows]
    header = generate_prose(("site", "top"), 70)
    long_text = generate_prose("long", 60_000)
    edge_cases = [
        (300, "http://lone.test/", f"<div>{header}</div>", header),
        *[(301, "http://twice.test/", f"<p>{generate_prose(1)}", generate_prose(1))]
        * 2,
        (302, "http://long.test/", "<div>" * 5000 + long_text, long_text),
        *(
            (
                page_id,
                "http://mirror.test/",
                f"<p>{generate_prose(2)}",
                generate_prose(2),
            )
            for page_id in range(400, 600)
        ),
        (303, "http://hot.test/", None, ""),
        (304, "no host", "bare text", "bare text"),
        (None, None, "", ""),
    ]
    pages_df = with_extra_columns(
        table(spark, "pages", rows + [row[:3] for row in edge_cases]), "host", "text"
    )
    result_df = extract_main_text(pages_df, BoilerplateRules(cohort_pages=40))
    assert_same_rows(
        result_df,
        expected + [(page_id, url, text) for page_id, url, _, text in edge_cases],
    )
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("parse_pages")
        == 1
    )


def test_distributes_duplicate_rows_across_cohorts(spark):
    rows = [(1, "x://site/a", make_unmarked_page(article(n))) for n in range(12)]
    pages_df = table(spark, "pages", rows + rows[:1] * 600)
    rules = BoilerplateRules(cohort_pages=20)
    cohorts_df = main_text._build_parsed_cohorts(
        pages_df.toDF("id", "url", "html"), rules
    )
    assert (
        max(row["count"] for row in cohorts_df.groupBy("cohort").count().collect()) < 60
    )
    expected = [("\n".join(article(n)),) for n in [*range(12), *[0] * 600]]
    assert_same_rows(extract_main_text(pages_df, rules).select("text"), expected)
