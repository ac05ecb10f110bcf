"""Split Bronze rows into trusted (Silver), quarantined and duplicate rows.

Bronze rows have a unique ``row_id`` that increases in ingestion order. Rows are duplicates if they
match on every other column, including extra columns; the first occurrence is kept. ``scope`` lists
the columns, such as ``file_name``, that partition the rows for cross-row checks.

The first pass reads only the columns needed to count names per fuel code and rows per grain hash.
The second pass flags rule violations. A row with a unique grain cannot be a duplicate, so it skips
the deduplication shuffle if it misses a Bloom filter of the repeated hashes. Only the remaining
rows are deduplicated, and distinct rows that share a grain violate the grain rule. These checks
compare actual column values, so hash collisions add work but do not affect the result.
Every step pre-aggregates before shuffling and none uses window functions, so heavily skewed grains
and duplicate groups are safe.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from motorlake.errors import SchemaError
from motorlake.functions.periods import period_start
from motorlake.operators.checkpoints import SizedCheckpoint, measure, written_table
from motorlake.operators.joins import can_broadcast, with_bloom_filter_flag, lookup_join
from motorlake.quality import rules
from motorlake.schema import (
    GRAIN,
    SOURCE_COLUMNS,
    conform_to_source_schema,
    quoted,
    require_columns,
)

_RESERVED_COLUMNS = {
    "source_index",
    "kept_index",
    "data_referencia",
    "year",
    "month",
    "dq_reasons",
    "dq_severity",
    "dq_action",
    "dq_processed_at",
}
_FUEL_FLAG = rules.FUEL_RULE.column
_GRAIN_FLAG = rules.GRAIN_RULE.column
_IS_QUARANTINED = " OR ".join(rule.column for rule in rules.QUARANTINE_RULES)
# Expect a few thousand hash collisions among a billion distinct grains.
_FINGERPRINT_BITS = 48
# A Parquet row group is read by a single task and would reach about 10M rows without this limit.
_MOST_ROWS_PER_FILE = 1_000_000


class _CollisionKeys(NamedTuple):
    """Repeated grain hashes, fuel codes with multiple names, and an upper bound on each size."""

    fingerprints: DataFrame
    fuel_codes: DataFrame
    size_bytes: int | None


def trusted_rows(bronze: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return only the typed Silver rows, without materializing all validated rows."""
    return ValidationResult(bronze, scope, stored=False).silver


def duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Return only the dropped duplicates, without evaluating the other rules."""
    content_cols = _content_columns(bronze, ())
    candidates = _materialize_duplicate_candidates(
        conform_to_source_schema(bronze)
    ).table
    return _find_dropped_duplicates(
        candidates, _deduplicate(candidates, content_cols), content_cols
    )


def find_duplicate_grain_rows(bronze: DataFrame) -> DataFrame:
    """Return all rows whose grain occurs more than once."""
    candidates, _, size_bytes = _materialize_duplicate_candidates(bronze)
    return _join_duplicate_grain_counts(candidates, GRAIN, size_bytes, "inner").drop(
        "_on_grain"
    )


class ValidationResult:
    """The result of applying all data quality rules to a Bronze DataFrame.

    Rows are validated once and materialized to shared storage, which all outputs read from.
    Pass ``stored=False`` if only one output is needed; then only the deduplicated rows with
    repeated grains are written.
    """

    def __init__(
        self, bronze: DataFrame, scope: Sequence[str] = (), stored: bool = True
    ) -> None:
        self._scope = list(scope)
        self._content = _content_columns(bronze, scope)
        materialize = _materialize_compressed if stored else lambda rows: rows
        bronze = conform_to_source_schema(bronze)
        grain_cols = [*scope, *GRAIN]
        collision_keys = _find_collision_keys(bronze, scope)
        flagged = materialize(
            _with_validation_flags(bronze, collision_keys, scope, self._content)
        )
        unique_rows = flagged.filter("NOT _may_repeat").selectExpr(
            "*", "1L AS _copies", "1L AS _on_grain"
        )
        self._candidates = flagged.filter("_may_repeat")
        dedup_cols = [quoted(name) for name in flagged.columns if name != "row_id"]
        deduplicated = _deduplicate(self._candidates, dedup_cols)
        self._firsts, _, size_bytes = measure(deduplicated, _materialize_compressed)
        with_grain_counts = _join_duplicate_grain_counts(
            self._firsts, grain_cols, size_bytes, "left"
        )
        self._rows = unique_rows.unionByName(with_grain_counts).selectExpr(
            "*", f"(_on_grain > 1) IS TRUE AS {_GRAIN_FLAG}"
        )

    @cached_property
    def silver(self) -> DataFrame:
        """Deduplicated rows that pass all rules, cast to Silver types with values unchanged."""
        return (
            self._rows.filter(f"NOT ({_IS_QUARANTINED})")
            .selectExpr("row_id AS source_index", *self._scope, *self._content)
            .withColumn("ano_modelo", col("ano_modelo").try_cast("bigint"))
            .withColumn("data_referencia", period_start())
        )

    @cached_property
    def quarantine(self) -> DataFrame:
        """Deduplicated rows that fail a rule, with original values and all failure reasons."""
        reasons_sql = ", ".join(
            f"if({rule.column}, '{rule.id}', NULL)" for rule in rules.QUARANTINE_RULES
        )
        return self._rows.filter(_IS_QUARANTINED).selectExpr(
            "row_id AS source_index",
            *self._scope,
            *self._content,
            *_audit_columns(f"concat_ws('|', {reasons_sql})", rules.GRAIN_RULE),
        )

    @cached_property
    def duplicates(self) -> DataFrame:
        """Dropped duplicates, unchanged, with ``kept_index`` pointing to the first occurrence."""
        return _find_dropped_duplicates(
            self._candidates, self._firsts, [*self._scope, *self._content]
        )

    def delivered(self, group_cols: Sequence[str]) -> DataFrame:
        """Return the ``count`` of Bronze rows, grouped by ``group_cols``."""
        return self._rows.groupBy(*group_cols).agg(F.expr("sum(_copies) AS count"))

    def ledger(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return row reconciliation counts, grouped by ``group_cols``.

        ``duplicate_rows``, ``quarantine_rows`` and ``silver_rows`` add up to ``bronze_rows``, and
        ``silver_centavos`` sums the trusted prices. Each rule's column counts the raw rows that
        violate it; only the grain rule is counted after deduplication.
        """
        count_exprs = {
            "bronze_rows": "_copies",
            "duplicate_rows": "_copies - 1",
            "quarantine_rows": f"int({_IS_QUARANTINED})",
            "silver_rows": f"int(NOT ({_IS_QUARANTINED}))",
            rules.SCHEMA_RULE.column: "0",
            **{
                rule.column: f"if({rule.column}, _copies, 0)"
                for rule in rules.QUARANTINE_RULES
            },
            _GRAIN_FLAG: f"int({_GRAIN_FLAG})",
            rules.DUPLICATE_RULE.column: "if(_copies > 1, _copies, 0)",
        }
        return self._rows.groupBy(*group_cols).agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in count_exprs.items()
            ),
            F.expr(
                f"try_sum(if({_IS_QUARANTINED}, NULL, valor_centavos)) AS silver_centavos"
            ),
        )


def failed_rules() -> Column:
    """Return the failed rule IDs of a ``ledger`` row, in report order, separated by '|'."""
    failed_ids_sql = ", ".join(
        f"if({rule.column} > 0, '{rule.id}', NULL)" for rule in rules.RULES
    )
    return F.expr(f"concat_ws('|', {failed_ids_sql})")


def _content_columns(bronze: DataFrame, scope: Sequence[str]) -> list[str]:
    """Return the columns used for deduplication: source columns, then any extra columns."""
    require_columns(bronze, [*SOURCE_COLUMNS, "row_id", *scope])
    extra_cols = [
        name
        for name in bronze.columns
        if name not in {*SOURCE_COLUMNS, "row_id", *scope}
    ]
    if conflicts := sorted(
        name for name in extra_cols if name.lower() in _RESERVED_COLUMNS
    ):
        raise SchemaError(
            f"Bronze uses column names that cleaning adds: {', '.join(conflicts)}"
        )
    return [*SOURCE_COLUMNS, *map(quoted, extra_cols)]


def _materialize_compressed(rows: DataFrame) -> DataFrame:
    return written_table(rows, compression="zstd", rows_per_file=_MOST_ROWS_PER_FILE)


def _with_grain_hash(bronze: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    full_hash = xxhash64(*scope, *GRAIN)
    return bronze.withColumn(
        "_grain_hash", shiftrightunsigned(full_hash, 64 - _FINGERPRINT_BITS)
    )


def _materialize_duplicate_candidates(bronze: DataFrame) -> SizedCheckpoint:
    """Materialize all rows whose grain occurs more than once, plus a few false positives."""
    rows = _with_grain_hash(bronze)
    repeated_hashes = rows.groupBy("_grain_hash").count().filter("count > 1")
    candidates = with_bloom_filter_flag(
        rows, repeated_hashes, ["_grain_hash"], "_may_repeat"
    ).filter("_may_repeat")
    return measure(
        candidates.drop("_grain_hash", "_may_repeat"), _materialize_compressed
    )


def _find_collision_keys(bronze: DataFrame, scope: Sequence[str]) -> _CollisionKeys:
    fuel_keys = [*scope, "sigla_combustivel"]
    counts = measure(
        _with_grain_hash(bronze, scope)
        .select("_grain_hash", struct(*fuel_keys, "nome_combustivel").alias("_fuel"))
        .groupingSets([["_fuel"], ["_grain_hash"]], "_fuel", "_grain_hash")
        .agg(F.expr("count(*) AS _rows"))
        .filter("_fuel IS NOT NULL OR _rows > 1")
    )
    repeated_hashes = counts.table.filter("_fuel IS NULL").select("_grain_hash")
    ambiguous_fuel_codes = (
        counts.table.filter("_fuel IS NOT NULL")
        .select("_fuel.*", "_rows")
        .groupBy(*fuel_keys)
        .agg(F.expr("count(*) AS _fuel_names"), F.expr("sum(_rows) AS _of_fuel"))
        .filter("_fuel_names > 1")
    )
    # The counts table bounds both sizes. If it is too large to broadcast, each is sized separately.
    size_bound = (
        counts.size_bytes
        if can_broadcast(bronze.sparkSession, counts.size_bytes)
        else None
    )
    return _CollisionKeys(repeated_hashes, ambiguous_fuel_codes, size_bound)


def _join_duplicate_grain_counts(
    rows: DataFrame, grain_cols: Sequence[str], size_bytes: int, how: str
) -> DataFrame:
    """Join each repeated grain's row count (``_on_grain``) to materialized rows of known size."""
    grain_counts = (
        rows.groupBy(*grain_cols)
        .agg(F.expr("count(*) AS _on_grain"))
        .filter("_on_grain > 1")
    )
    size_bound = size_bytes if can_broadcast(rows.sparkSession, size_bytes) else None
    return lookup_join(
        rows, grain_counts, grain_cols, how, size_bound, uses="_on_grain"
    )


def _with_validation_flags(
    bronze: DataFrame,
    collision_keys: _CollisionKeys,
    scope: Sequence[str],
    content_cols: Sequence[str],
) -> DataFrame:
    """Add flags for row-level and fuel rule violations, and for possibly repeated grains."""
    fuel_keys = [*scope, "sigla_combustivel"]
    rows = _with_grain_hash(bronze, scope)
    rows = with_bloom_filter_flag(
        rows, collision_keys.fingerprints, ["_grain_hash"], "_may_repeat"
    )
    rows = lookup_join(
        rows,
        collision_keys.fuel_codes,
        fuel_keys,
        "left",
        collision_keys.size_bytes,
        uses="_of_fuel",
    )
    flags = "_may_repeat", f"_fuel_names IS NOT NULL AS {_FUEL_FLAG}"
    return rules.with_row_rule_flags(
        rows.selectExpr("row_id", *scope, *content_cols, *flags)
    )


def _deduplicate(rows: DataFrame, dedup_cols: Sequence[str]) -> DataFrame:
    first_row_id = F.expr("min(row_id) AS row_id")
    row_count = F.expr("count(*) AS _copies")
    return rows.groupBy(*dedup_cols).agg(first_row_id, row_count)


def _find_dropped_duplicates(
    rows: DataFrame, deduplicated: DataFrame, dedup_cols: Sequence[str]
) -> DataFrame:
    row_struct = f"struct({', '.join(dedup_cols)}) AS _row"
    first_occurrences = deduplicated.filter("_copies > 1").selectExpr(
        row_struct, "row_id AS kept_index", "_copies"
    )
    audit_cols = _audit_columns(f"'{rules.DUPLICATE_RULE.id}'", rules.DUPLICATE_RULE)
    return (
        lookup_join(
            rows.selectExpr(row_struct, "row_id"),
            first_occurrences,
            ["_row"],
            uses="_copies",
        )
        .filter("row_id <> kept_index")
        .selectExpr("row_id AS source_index", "kept_index", "_row.*", *audit_cols)
    )


def _audit_columns(reasons_sql: str, rule: rules.Rule) -> list[str]:
    return [
        f"{reasons_sql} AS dq_reasons",
        f"'{rule.severity}' AS dq_severity",
        f"'{rule.action}' AS dq_action",
    ]
