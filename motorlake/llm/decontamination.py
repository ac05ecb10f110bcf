"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A
document span matches the window if it contains enough of those shingles at the same offsets; the
default requires all of them, which is an exact match. Following the prefix filter of Chaudhuri,
Ganti and Kaushik (2006), a span allowed to miss m shingles must contain one of the window's m + 1
rarest. Only those are joined with the corpus, and length and position filters prune the candidates
before verification.

The corpus is scanned once, keeping only the shingles that also occur in the benchmark.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    split,
    struct,
    translate,
    xxhash64,
)

from motorlake.llm.columns import null_to_empty
from motorlake.operators.checkpoints import (
    checkpoint_with_aggregates,
    measure,
    written_table,
)
from motorlake.operators.joins import lookup_join

# Every non-alphanumeric ASCII character is a word separator.
_WORD_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


@dataclass(frozen=True)
class ContaminationRule:
    """Matching criteria for benchmark contamination.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It is split into shingles of ``shingle_words`` words, and ``containment`` is the minimum
    fraction of them that a document must match. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and containment lies in (0, 1]."
            )


DEFAULT_RULE = ContaminationRule()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    max_broadcast_shingles: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``hit_words`` lists the zero-based
    positions of the words covered by any matching window, and ``item_ids`` lists the distinct
    items those windows belong to; both are sorted ascending. Null texts have no words. Items with
    a null id produce hits but are omitted from ``item_ids``. Document ids may be null or
    duplicated, and other columns are ignored.

    If the benchmark has at most ``max_broadcast_shingles`` distinct shingles, their hashes are
    broadcast to avoid shuffling the corpus. Larger benchmarks use a salted shuffle join.
    """
    scanned, matches = _scan_corpus(
        docs, benchmark, rule, max_broadcast_shingles, id_col, text_col
    )
    return (
        scanned.filter("is_head")
        .join(matches, "key", "left")
        .select(
            col("key.id").alias(id_col),
            col("n_words").cast("bigint"),
            *(
                coalesce(name, array()).alias(name)
                for name in ("hit_words", "item_ids")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    max_broadcast_shingles: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    _, matches = _scan_corpus(
        docs, benchmark, rule, max_broadcast_shingles, id_col, text_col
    )
    keyed_docs = docs.select(_document_key(id_col, text_col), struct("*").alias("row"))
    return keyed_docs.join(
        written_table(matches.select("key")), "key", "left_anti"
    ).select("row.*")


def tokenize_words(text: Column | str) -> Column:
    """Split text into words as defined by ``ContaminationRule``."""
    normalized = translate(
        null_to_empty(text),
        string.ascii_uppercase + _WORD_SEPARATORS,
        string.ascii_lowercase + " " * len(_WORD_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash, since ids may be null or duplicated."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("version")).alias(
        "key"
    )


def _scan_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    max_broadcast_shingles: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized corpus scan and the benchmark matches per document."""
    windows, aggregates = checkpoint_with_aggregates(
        _build_benchmark_windows(benchmark, rule),
        collect_set("width").alias("widths"),
        store=written_table,
    )
    window_shingles = windows.select("window", "length", "needed", inline("shingles"))
    hashes, num_hashes, _ = measure(
        window_shingles.select("hash", lit(True).alias("is_shared")).distinct()
    )
    doc_shingles = _explode_shingles(
        docs.select(
            _document_key(id_col, text_col), tokenize_words(text_col).alias("words")
        ),
        sorted(aggregates["widths"]) or [1],
    )
    if num_hashes <= max_broadcast_shingles:
        joined = doc_shingles.join(broadcast(hashes), "hash", "left")
    else:
        joined = lookup_join(doc_shingles, hashes, ["hash"], "left")
    scanned = written_table(joined.filter("is_shared OR is_head").drop("hash"))
    occurrences = scanned.filter("is_shared").select(
        "key", "n_words", "position", "shingle"
    )
    return scanned, _find_leaks(occurrences, window_shingles, windows)


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the distinct windows with their item ids, shingles and required match count."""
    window_size = rule.window_words
    words_sql = _shingle_words_sql("at", rule.shingle_words)
    shingle_sql = (
        "at AS offset, array_join(slice(words, at + 1, width), ' ') AS shingle"
    )
    return (
        benchmark.select("item_id", tokenize_words("text").alias("item"))
        .filter("size(item) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(item) - {window_size} + 1, 1))) AS start",
        )
        .groupBy(F.slice("item", col("start"), window_size).alias("words"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("length", size("words"))
        .withColumn("width", least("length", lit(rule.shingle_words)))
        .selectExpr(
            "monotonically_increasing_id() AS window",
            "item_ids",
            "length",
            "width",
            f"int(ceil((length - width + 1) * {rule.containment}D - 1e-9)) AS needed",
            "transform(sequence(0, length - width),"
            f" at -> struct({shingle_sql}, xxhash64({words_sql}) AS hash)) AS shingles",
        )
    )


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode to one row per word and shingle width, with exactly one ``is_head`` row per document.

    Codegen defers building the ``shingle`` string to the rows that survive the join on ``hash``.
    """
    words_sql = _shingle_words_sql("position", widths[-1])
    in_bounds_sql = "position + width <= size(words)"
    return (
        docs.selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
        )
        .selectExpr(
            "*", f"stack({len(widths)}, {', '.join(map(str, widths))}) AS width"
        )
        .selectExpr(
            "key",
            "size(words) AS n_words",
            "position",
            f"position = 0 AND width = {widths[0]} AS is_head",
            f"if({in_bounds_sql}, xxhash64({words_sql}), xxhash64(key)) AS hash",
            f"if({in_bounds_sql}, concat_ws(' ', {words_sql}), NULL) AS shingle",
        )
    )


def _shingle_words_sql(start: str, max_width: int) -> str:
    """Build a SQL list of ``width`` words from ``start``, padded with nulls, which hashing skips."""
    return ", ".join(
        f"if({i} < width, get(words, {start} + {i}), NULL)" for i in range(max_width)
    )


def _find_leaks(
    occurrences: DataFrame, window_shingles: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return ``key``, ``hit_words`` and ``item_ids`` for each document that matches a window."""
    rarest_first = Window.partitionBy("window").orderBy("count", "shingle", "offset")
    # Shingles missing from the corpus have a null count, so they sort first and match nothing.
    prefixes = (
        window_shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .withColumn("tokens", count("*").over(Window.partitionBy("window")))
        .filter("rank <= tokens - needed + 1 AND count > 0")
        .groupBy("shingle", "count")
        .agg(collect_list(struct("window", "length", "offset")).alias("postings"))
    )
    candidates = (
        lookup_join(occurrences, prefixes, ["shingle"], uses="count")
        .select("key", "n_words", "position", inline("postings"))
        .filter(
            "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
        )
        .selectExpr("key", "window", "position - offset AS start")
        .distinct()
    )
    expected_shingles = (
        lookup_join(written_table(candidates), windows, ["window"])
        .select(
            "key", "window", "start", "length", "needed", "item_ids", inline("shingles")
        )
        .withColumn("position", col("start") + col("offset"))
    )
    return (
        expected_shingles.join(occurrences, ["key", "position", "shingle"], "left_semi")
        .groupBy("key", "window", "start", "length", "needed", "item_ids")
        .count()
        .filter("count >= needed")
        .groupBy("key")
        .agg(
            _collect_array_union(expr("sequence(start, start + length - 1)")).alias(
                "hit_words"
            ),
            _collect_array_union(col("item_ids")).alias("item_ids"),
        )
    )


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
