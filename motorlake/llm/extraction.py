"""Extract the main text of web pages by removing each host's template boilerplate.

Pages are grouped by host. Their token streams are concatenated, and a suffix array finds the long
token runs shared by distinct pages. Blocks covered by those runs are classified as template, and
the page-specific blocks are used to locate the article. Repetition cannot detect ads or comments
that differ on every page, so blocks that the markup identifies as boilerplate are also removed.

Large hosts are hash-partitioned into cohorts of bounded size. Cohorts only distribute the work:
page and run counts are aggregated over the whole host before any block is classified.

A section or language of a host can have its own template, so counts are also aggregated for each
directory prefix of the URL path.
"""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    count,
    greatest,
    lower,
    octet_length,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from motorlake.llm.arrays import lengths_to_offsets, iter_text_slices
from motorlake.llm.columns import null_to_empty
from motorlake.llm.markup import BLOCK_SCHEMA, Block, page_blocks
from motorlake.llm.run_counts import Tokens, count_frequent_runs, page_item_indices
from motorlake.operators.joins import lookup_join

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PATH_PATTERN = re.compile(_HOST_PATTERN + r"[^/?#]*(?P<path>[^?#]*)")
_HOST_SCOPE = ""

# A scope's page indices, its thresholds, and the number of pages sharing each token.
_ScopeStats = tuple[list[int], tuple[float, float, float], np.ndarray]


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a block as part of its host's template.

    Runs of at least ``min_tokens`` words and tags must cover a ``coverage`` fraction of the block
    and occur on at least two distinct pages and a ``share`` fraction of the host's pages. Articles
    quote and copy one another, so blocks inside an article use ``article_pages`` and
    ``article_share`` instead. Only blocks below ``own_share`` count as page-specific when locating
    an untagged article.

    ``share`` and ``article_share`` also apply within a section, such as ``/de`` or ``/de/sport``,
    provided that the runs occur on at least ``section_pages`` of its distinct pages.
    """

    min_tokens: int = 6
    coverage: float = 0.75
    own_share: float = 0.1
    share: float = 0.5
    article_pages: int = 5
    article_share: float = 0.9
    section_pages: int = 10

    def limits(self, scope: str, num_pages: int) -> tuple[float, float, float]:
        """Return the minimum page counts for shared, template and in-article template blocks."""
        shared_min, template_min = (
            max(2, share * num_pages) for share in (self.own_share, self.share)
        )
        article_min = max(self.article_pages, self.article_share * num_pages)
        if scope == _HOST_SCOPE:
            return shared_min, template_min, article_min
        template_min = max(template_min, self.section_pages)
        return template_min, template_min, max(article_min, self.section_pages)


DEFAULT_RULE = TemplateRule()


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = DEFAULT_RULE,
    cohort_pages: int = 256,
    cohort_bytes: int = 1 << 24,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the id, URL, main ``text`` and ``template_blocks`` count for each input row.

    The text contains the retained blocks in page order, one per line; it is empty if the HTML is
    null or has no visible text. Pages without a host are grouped as one host. Pages with duplicate
    content, such as repeated rows, are counted once and all keep their text. Single-page hosts are
    classified by markup alone. Ids may be null or duplicated, and other columns are ignored.

    Only the visible text of each page is shuffled, and only once. On average, a cohort has at most
    ``cohort_pages`` pages and ``cohort_bytes`` of HTML. Neither setting affects the result.
    """
    page_schema = DataType.fromDDL(
        f"struct<identity: binary, blocks: array<{BLOCK_SCHEMA}>>"
    )
    arrow_type = to_arrow_type(page_schema)

    @arrow_udf(page_schema)
    def parse_html(html: pa.Array) -> pa.Array:
        batches = (
            map(page_blocks, chunk.to_pylist()) for chunk in iter_text_slices(html)
        )
        fingerprinted = (
            [(_article_fingerprint(page), page) for page in batch] for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(batch, arrow_type) for batch in fingerprinted]
        )

    def get_scopes(cohort: pa.Table) -> dict[str, list[int]]:
        return _group_by_scope(cohort["url"].to_pylist())

    def get_min_pages(scope: str, num_pages: int) -> float:
        return min(rule.limits(scope, num_pages))

    def extract_cohort(cohort: pa.Table, run_counts: pa.Table) -> pa.Table:
        blocks = _to_block_lists(cohort["blocks"])
        if cohort["is_split"][0].as_py():
            tokens = Tokens.of_cohort(cohort)
            rows_by_scope = get_scopes(cohort)
            scopes = run_counts.to_pylist()
            scope_stats = (
                _scope_stats_from_counts(tokens, rows_by_scope[row["scope"]], row, rule)
                for row in scopes
            )
            results = _remove_boilerplate(blocks, tokens, scope_stats, rule)
        else:
            results = extract_host_texts(blocks, rule, cohort["url"].to_pylist())
        texts, template_counts = zip(*results, strict=True)
        output = cohort.select(["id", "url"]).append_column("text", pa.array(texts))
        return output.append_column(
            "template_blocks", pa.array(template_counts, pa.int32())
        )

    pages = pages.select(id_col, url_col, null_to_empty(html_col)).toDF(
        "id", "url", "html"
    )
    pages = pages.withColumn(
        "host", lower(regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1))
    )
    num_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(count("*").alias("pages"), ceil(num_cohorts).alias("cohorts"))
        .where("cohorts > 1")
    )
    page_hash = xxhash64("id", "url", "html").alias("ticket")
    parsed = pages.select(
        "id", "url", "host", page_hash, parse_html("html").alias("page")
    )
    salted = lookup_join(
        parsed, large_hosts, ["host"], "left", uses="pages"
    ).selectExpr(
        "id",
        "url",
        "host",
        "page.*",
        "pmod(ticket, coalesce(cohorts, 1)) AS cohort",
        "cohorts IS NOT NULL AS is_split",
    )
    schema = StructType(salted.schema.fields[:2]).add("text", "string")
    cohorts = salted.groupBy("host", "cohort")
    run_counts = count_frequent_runs(
        cohorts, rule.min_tokens, get_scopes, get_min_pages
    )
    extracted = cohorts.cogroup(run_counts).applyInArrow(
        extract_cohort, schema.add("template_blocks", "integer")
    )
    return extracted.toDF(id_col, url_col, "text", "template_blocks")


def extract_host_texts(
    pages: Sequence[Sequence[Block]],
    rule: TemplateRule,
    urls: Sequence[str | None] = (),
) -> list[tuple[str, int]]:
    """Return each page's main text and removed template block count, given all pages of a host."""
    tags = pa.array([block.tag for page in pages for block in page], pa.large_string())
    texts = pa.array(
        [block.text for page in pages for block in page], pa.large_string()
    )
    tokens = Tokens.of(tags, texts, [len(page) for page in pages])
    fingerprints = np.array([_article_fingerprint(page) for page in pages])
    scope_stats = []
    for scope, rows in _group_by_scope(urls or [None] * len(pages)).items():
        unique_fingerprints, fingerprint_ids = np.unique(
            fingerprints[rows], return_inverse=True
        )
        thresholds = rule.limits(scope, len(unique_fingerprints))
        if min(thresholds) <= len(unique_fingerprints):
            scope_stats.append(
                (
                    rows,
                    thresholds,
                    tokens.take(rows).sharing(fingerprint_ids, rule.min_tokens),
                )
            )
    return _remove_boilerplate(pages, tokens, scope_stats, rule)


def _group_by_scope(urls: Sequence[str | None]) -> dict[str, list[int]]:
    """Group row indices by scope: the whole host and each directory prefix of the URL path."""
    rows_by_scope = defaultdict(list)
    for row, url in enumerate(urls):
        segments = filter(None, _PATH_PATTERN.match(url or "")["path"].split("/"))
        for scope in accumulate(
            [f"/{segment}" for segment in segments][:-1], initial=_HOST_SCOPE
        ):
            rows_by_scope[scope].append(row)
    return rows_by_scope


def _scope_stats_from_counts(
    tokens: Tokens, rows: list[int], scope_counts: dict, rule: TemplateRule
) -> _ScopeStats:
    """Build scope statistics for a cohort's ``rows`` from counts aggregated over all cohorts."""
    runs = scope_counts["runs"] or []
    counts = scope_counts["counts"] or []
    pages_per_token = tokens.take(rows).counted_sharing(runs, counts, rule.min_tokens)
    return (
        rows,
        rule.limits(scope_counts["scope"], scope_counts["pages"]),
        pages_per_token,
    )


def _remove_boilerplate(
    pages: Sequence[Sequence[Block]],
    tokens: Tokens,
    scope_stats: Iterable[_ScopeStats],
    rule: TemplateRule,
) -> list[tuple[str, int]]:
    """Apply the scope thresholds and return each page's main text and template block count."""
    meets_threshold = np.zeros((len(tokens.block_lengths), 3), bool)
    for rows, thresholds, pages_per_token in scope_stats:
        block_indices = page_item_indices(rows, tokens.block_counts)
        pages_per_block = _count_pages_per_block(
            tokens.block_lengths[block_indices], pages_per_token, rule.coverage
        )
        meets_threshold[block_indices] |= pages_per_block[:, None] >= thresholds
    results = []
    for page, start in zip(
        pages, lengths_to_offsets(tokens.block_counts)[:-1], strict=True
    ):
        is_shared, is_template, is_article_template = meets_threshold[
            start : start + len(page)
        ].T
        article_indices = _find_tagged_article_blocks(page) or _infer_article_blocks(
            page, ~is_shared, is_template
        )
        content_indices = [i for i in article_indices if not is_article_template[i]]
        template_count = np.count_nonzero(np.delete(is_template, content_indices))
        results.append(
            ("\n".join(page[i].text for i in content_indices), template_count)
        )
    return results


def _to_block_lists(column: pa.ChunkedArray) -> list[list[Block]]:
    column = column.combine_chunks()
    blocks = list(
        map(Block, *(field.to_pylist() for field in column.flatten().flatten()))
    )
    return [
        blocks[start:end]
        for start, end in pairwise(
            lengths_to_offsets(column.value_lengths().to_numpy())
        )
    ]


def _article_fingerprint(page: Sequence[Block]) -> bytes:
    """Compute a deduplication key so that copies of an article are not mistaken for a template.

    Hashes the tagged article's headline, falling back to the article or page text.
    """
    article = [page[i] for i in _find_tagged_article_blocks(page)]
    content_blocks = article or [block for block in page if not block.is_furniture]
    key_blocks = [block for block in article if block.tag == "h1"] or content_blocks
    return hashlib.sha256(
        "\n".join(block.text for block in key_blocks).encode()
    ).digest()[:16]


def _count_pages_per_block(
    lengths: np.ndarray, pages_per_token: np.ndarray, coverage: float
) -> np.ndarray:
    """Count the distinct pages that share the runs covering each block of ``lengths`` tokens."""
    # Sort the counts within each block and take the highest one that meets the required coverage.
    stride = pages_per_token.max(initial=0) + 1
    sorted_keys = np.sort(
        np.repeat(np.arange(len(lengths)), lengths) * stride + pages_per_token
    )
    return (
        sorted_keys[
            lengths_to_offsets(lengths)[1:]
            - np.ceil(lengths * coverage).astype(np.int64)
        ]
        % stride
    )


def _find_tagged_article_blocks(page: Sequence[Block]) -> list[int]:
    """Return the block indices of the ``<article>`` with the headline, or else the most text."""
    articles = defaultdict(list)
    for i, block in enumerate(page):
        if block.article and not block.is_furniture:
            articles[block.article].append(i)

    def score_blocks(indices: list[int]) -> tuple[bool, int]:
        prose = [page[i] for i in indices if not page[i].is_links]
        return any(block.tag == "h1" for block in prose), sum(
            len(block.text) for block in prose
        )

    best_article = max(articles.values(), key=score_blocks, default=[])
    has_headline, text_length = score_blocks(best_article)
    untagged = [
        i for i, block in enumerate(page) if not (block.article or block.is_furniture)
    ]
    # Some pages tag a teaser as an article while leaving the main article untagged.
    return (
        best_article
        if has_headline or 3 * text_length > score_blocks(untagged)[1]
        else []
    )


def _infer_article_blocks(
    page: Sequence[Block], is_page_specific: np.ndarray, is_template: np.ndarray
) -> list[int]:
    """Infer the article's block indices for a page with no tagged article.

    Within its containing element, the article spans the first to the last non-template prose
    block. Link lists in that range are excluded.
    """
    candidates = [i for i, block in enumerate(page) if not block.is_furniture]
    candidates = [i for i in candidates if page[i].main] or candidates
    prose_indices = [i for i in candidates if not (page[i].is_links or is_template[i])]
    if element_id := _find_article_element(
        [page[i] for i in prose_indices if is_page_specific[i]]
    ):
        prose_indices = [i for i in prose_indices if element_id in page[i].path]
    article_span = (
        i
        for i in candidates
        if prose_indices and prose_indices[0] <= i <= prose_indices[-1]
    )
    return [i for i in article_span if page[i].tag == "p" or not page[i].is_links]


def _find_article_element(page_specific_blocks: Sequence[Block]) -> int:
    """Return the id of the innermost element that contains the article, or 0 if there is none.

    The element must contain the headline and over a quarter of the page-specific prose, or over
    three quarters of that prose if there is no headline.
    """
    headline = next(
        (block for block in page_specific_blocks if block.tag == "h1"), None
    )
    body = [block for block in page_specific_blocks if block is not headline]
    text_lengths: Counter[int] = Counter()
    for block in body:
        text_lengths.update(dict.fromkeys(block.path[:-1], len(block.text)))
    threshold = sum(len(block.text) for block in body) * (1 / 4 if headline else 3 / 4)
    candidates = headline.path if headline else text_lengths
    return max(
        (
            element_id
            for element_id in candidates
            if text_lengths[element_id] > threshold
        ),
        default=0,
    )
