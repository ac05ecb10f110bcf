"""Tests for main-text extraction on synthetic sites, with brute-force suffix array checks."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motorlake.llm.extraction import DEFAULT_RULE, extract_main_text, extract_host_texts
from motorlake.llm.markup import page_blocks
from motorlake.llm.queries import page_texts, read_table
from motorlake.llm.suffix_array import count_pages_sharing_runs, suffix_array
from tests.llm.texts import count_rows_by, sentences, table, with_conflicting_columns
from tests.support import get_data_dir

SCHEMA = "page_id bigint, url string, html string"
streams = st.lists(st.integers(0, 2), max_size=25)


def extract(*pages):
    return [
        text
        for text, _ in extract_host_texts(list(map(page_blocks, pages)), DEFAULT_RULE)
    ]


def story(seed):
    return [sentences((seed, paragraph), 2) for paragraph in range(3)]


def unmarked_page(seed, site="site"):
    """Build a page with no semantic markup to distinguish the template from the article."""
    blocks = [
        sentences((site, "top"), 1),
        "Home",
        *story(seed),
        f"{sentences(site, 2)} {seed}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None)
@given(streams)
def test_suffixes_are_sorted(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffix_array(np.array(tokens, np.int64)).tolist() == expected


@settings(deadline=None)
@given(st.lists(streams, min_size=1, max_size=5), st.integers(1, 4))
def test_shared_ngram_page_counts_match_brute_force(pages, length):
    def get_ngrams(page):
        return [page[start : start + length] for start in range(len(page) - length + 1)]

    expected = [
        max(
            (
                sum(ngram in get_ngrams(other) for other in pages)
                for ngram in covering_ngrams
            ),
            default=1,
        )
        for page in pages
        for covering_ngrams in (
            get_ngrams(page)[max(i - length + 1, 0) : i + 1] for i in range(len(page))
        )
    ]
    tokens = np.array(sum(pages, []), np.int64)
    lengths = list(map(len, pages))
    assert (
        count_pages_sharing_runs(tokens, lengths, range(len(pages)), length).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b&nbsp;\n &#233;<b>t</b>&eacute; <p>c<br>d<br><br>e",
            "a&b été\nc d\ne",
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c --><p>kept",
            "kept",
        ),
        (
            "<nav>n</nav><header>h</header><p>kept</p><aside>a</aside><form>f</form><footer>",
            "kept",
        ),
        (
            "<p hidden>h</p><p style='display: none'>d<div id=cookieBar>c</div>kept",
            "kept",
        ),
        ("<p class=ad>a<p>kept<ul><li class=promo>p<li>item</ul>", "kept\nitem"),
        (
            "<form><div class='sidebar-left'><main><p>kept</main><p>beside</div></form>",
            "kept",
        ),
        (
            "<article><header><h1>H</h1>by me</header><p>b<article>reply</article></article>",
            "H\nb",
        ),
        (
            "<article class='tag-cookies'><p>x <span class='hljs-comment'># y</span>",
            "x # y",
        ),
        (
            "<div><h1>H</h1><p>the long body</p></div><div>aside</div>",
            "H\nthe long body",
        ),
        (
            "<ul><li><a href=/a>Menu</a></ul><p>see <a href=/b>this</a> page",
            "see this page",
        ),
        ("<![if x]><![bogus]></div></b><p>1 < 2<table><tr><td>a<td>b", "1 < 2\na\nb"),
        (
            "<div class='text with-sidebar'><p>a<p><a href=/>link</a><p>b</div>",
            "a\nlink\nb",
        ),
        ("<main><header><h1>H</h1><p>by me</header><p>body</main>", "H\nbody"),
        ("<div>" * 3000 + "deep", "deep"),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup(html, text):
    assert extract(html) == [text]


def test_detects_template_by_repetition_without_semantic_markup():
    assert extract(unmarked_page(1), unmarked_page(2)) == [
        "\n".join(story(n)) for n in (1, 2)
    ]
    assert "Home" in extract(unmarked_page(1))[0]


def test_keeps_closing_line_shared_by_minority_of_articles():
    bodies = [[*story(n), *[sentences("motto", 1)] * (n % 4 == 0)] for n in range(12)]
    pages = ["<p>".join([*body, sentences("imprint", 1)]) for body in bodies]
    assert extract(*pages) == ["\n".join(body) for body in bodies]


def test_removes_article_blocks_only_when_shared_by_nearly_all_pages():
    notice = sentences("notice", 1)
    quote = sentences("quote", 2)
    bodies = [[f"Title {n}", *story(n), *[quote] * (n % 2)] for n in range(10)]
    pages = [
        f"<article><h1>{title}</h1><p>{'<p>'.join(rest)}<p>{notice}"
        for title, *rest in bodies
    ]
    assert extract(*pages) == ["\n".join(body) for body in bodies]


def test_duplicate_pages_keep_article_text():
    pages = [
        f"<article><h1>Title</h1><p>{sentences(1, 5)}<p>Copy {n}" for n in range(8)
    ]
    assert extract(*pages) == [f"Title\n{sentences(1, 5)}\nCopy {n}" for n in range(8)]
    assert extract(*[unmarked_page(1)] * 5, unmarked_page(2))[0] == "\n".join(story(1))


def test_splits_large_host_and_processes_hosts_independently(spark):
    rows = [
        (n, f"https://me@BIG.example:{n}/page", unmarked_page(n)) for n in range(200)
    ]
    rows += [
        (200 + n, f"http://small.example/{n}", unmarked_page(n, "small"))
        for n in range(2)
    ]
    result_df = extract_main_text(table(spark, SCHEMA, rows), cohort_pages=30)
    expected = [(n, url, "\n".join(story(n % 200)), 3) for n, url, _ in rows]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(("copies", "cohort_pages"), [(1, 256), (1, 1), (10_000, 256)])
def test_output_is_independent_of_duplicate_count_and_cohort_size(
    spark, copies, cohort_pages
):
    seeds = [*range(1, 41), *[0] * copies]
    pages, texts = (
        [builder(seed) for seed in range(41)] for builder in (unmarked_page, story)
    )
    rows = [
        (n, f"https://big.example/{n}", pages[seed]) for n, seed in enumerate(seeds)
    ]
    result_df = extract_main_text(table(spark, SCHEMA, rows), cohort_pages=cohort_pages)
    expected = {(n, "\n".join(texts[seed]), 3): 1 for n, seed in enumerate(seeds)}
    assert count_rows_by(result_df, "page_id", "text", "template_blocks") == expected


@pytest.mark.parametrize("cohort_pages", [7, 60])
def test_page_counts_are_exact_across_cohorts(spark, either_size, cohort_pages):
    template_line = sentences("on 90 of 100", 2)
    content_line = sentences("on 89 of 100", 2)
    bodies = [
        [
            f"Title {n}",
            *[template_line] * (n < 89),
            *story(n),
            *[content_line] * (n < 89),
        ]
        for n in range(100)
    ]
    # The last article has the template line only in its duplicate; other duplicates don't count.
    bodies += [
        [*bodies[99], template_line],
        *([*bodies[0], f"Copy {n}"] for n in range(19)),
    ]
    pages = [
        f"<article><h1>{title}</h1><p>{'<p>'.join(rest)}" for title, *rest in bodies
    ]
    rows = [(n, f"https://big.example/{n}", page) for n, page in enumerate(pages)]
    result_df = extract_main_text(table(spark, SCHEMA, rows), cohort_pages=cohort_pages)
    expected = [
        "\n".join(line for line in body if line != template_line) for body in bodies
    ]
    assert [row.text for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize("cohort_pages", [256, 9])
def test_detects_templates_per_site_section(spark, cohort_pages):
    rows, expected = [], []
    for section, size in {
        "de": 12,
        "fr": 12,
        "en/news": 12,
        "en/sport": 12,
        "series": 6,
    }.items():
        for n in range(size):
            # A notice is kept if quoted in another section, or if its section has too few pages.
            quoted = [sentences("de", 1)] * (section == "en/news" and n == 0)
            lines = [
                f"Title {len(rows)}",
                *quoted,
                *story(len(rows)),
                sentences(section, 1),
            ]
            element = "div" if section == "fr" else "article"
            html = f"<{element}><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}"
            rows.append(
                (len(rows), f"https://big.example:80/{section}/{n}/?from=/a/b", html)
            )
            expected.append("\n".join(lines if section == "series" else lines[:-1]))
    result_df = extract_main_text(table(spark, SCHEMA, rows), cohort_pages=cohort_pages)
    assert [row.text for row in sorted(result_df.collect())] == expected


def test_handles_cohorts_without_text(spark):
    pages = [None, "", "<p>one", "<br>", "<p>one", f"<p>{sentences(1, 1)}"]
    pages_df = table(spark, SCHEMA, [(n, None, page) for n, page in enumerate(pages)])
    results = sorted(extract_main_text(pages_df, cohort_pages=1).collect())
    assert [row.text for row in results] == ["", "", "one", "", "one", sentences(1, 1)]


def test_returns_text_for_every_edge_case_row(spark):
    long_text = sentences("long", 10_000)
    rows = [
        (1, None, None),
        (None, "", "<p>same"),
        (None, "", "<p>same"),
        (2, "a b://", long_text),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, SCHEMA, [*rows, (3, "//x", "")]))
    )
    expected = {(1, ""): 1, (None, "same"): 2, (2, long_text): 1, (3, ""): 1}
    assert count_rows_by(result_df, "page_id", "text") == expected
    assert extract_main_text(table(spark, SCHEMA, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark):
    data_dir = get_data_dir("sf0.01")
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "html")
    for row in page_texts(spark, data_dir).join(pages_df, "page_id", "full").collect():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?p>|</h1>", article)
        )
        lines = (" ".join(unescape(block).split()) for block in blocks)
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, lines)),
            len(row.text),
        )
