"""Data quality report and the audits that explain its findings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from motorlake.functions.money import PARSED_CENTAVOS
from motorlake.functions.periods import period_key
from motorlake.operators.grouping import merge_aggregates
from motorlake.operators.joins import with_group_aggregates
from motorlake.quality.rules import RULES, SCHEMA_RULE
from motorlake.quality.triage import ValidationResult, find_duplicate_grain_rows
from motorlake.schema import SOURCE_COLUMNS, missing_columns, quoted


def build_quality_report(
    bronze: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule, for the whole table or for each group in ``group_columns``.

    If a source column is missing, no other rule can be evaluated, so only the schema rule is
    reported, with ``invalid_rows`` set to the number of missing columns.
    """
    if missing := missing_columns(bronze):
        evaluated_rules = (SCHEMA_RULE,)
        counts = bronze.groupBy(*group_columns).agg(
            expr(f"{len(missing)}L AS {SCHEMA_RULE.column}")
        )
    else:
        evaluated_rules = RULES
        counts = ValidationResult(bronze, group_columns, stored=False).ledger(
            group_columns
        )
    rule_structs = ", ".join(
        f"('{rule.id}', {order}, {rule.column} + 0, '{rule.severity}', '{rule.action}',"
        f" '{rule.message}')"
        for order, rule in enumerate(evaluated_rules, start=1)
    )
    return counts.selectExpr(
        *group_columns,
        f"inline(array({rule_structs})) AS (rule, rule_order, invalid_rows, severity, action, message)",
    ).selectExpr(
        *group_columns,
        "rule",
        "rule_order",
        "invalid_rows = 0 AS passed",
        "invalid_rows",
        "severity",
        "action",
        "if(invalid_rows = 0, 'NONE', action) AS effective_action",
        "message",
    )


def check_schema_drift(batch: DataFrame) -> DataFrame:
    """Return a single-row summary of how a batch's columns differ from the source schema.

    A missing column blocks the batch, and its rows are not read. Extra columns are passed
    through, so they are included when checking for exact duplicates.
    """
    missing = missing_columns(batch)
    extra = sorted(set(batch.columns) - {*SOURCE_COLUMNS, "row_id"})
    if missing:
        counts = batch.sparkSession.range(1).selectExpr(
            "bigint(NULL) AS rows", "bigint(NULL) AS duplicate_rows"
        )
    else:
        duplicate_counts = (
            find_duplicate_grain_rows(batch)
            .groupBy(*SOURCE_COLUMNS, *map(quoted, extra))
            .agg(expr("count(*) AS _copies"))
        )
        counts = merge_aggregates(
            [
                batch.selectExpr("count(*) AS rows"),
                duplicate_counts.selectExpr(
                    "coalesce(sum(_copies - 1), 0) AS duplicate_rows"
                ),
            ]
        )
    return counts.select(
        lit(",".join(missing)).alias("missing_columns"),
        lit(",".join(extra)).alias("extra_columns"),
        lit(bool(missing)).alias("blocked"),
        "rows",
        "duplicate_rows",
    )


def audit_formatted_prices(bronze: DataFrame) -> DataFrame:
    """Parse each row's formatted price and classify how it compares with the numeric price."""
    verdict_sql = """CASE
        WHEN parsed_centavos IS NULL THEN 'unreadable'
        WHEN valor_centavos IS NULL THEN 'no_number'
        WHEN parsed_centavos <> valor_centavos THEN 'mismatch'
        WHEN valor_centavos <= 0 THEN 'not_positive'
        ELSE 'ok'
    END"""
    return bronze.selectExpr(
        "row_id",
        "valor_formatado",
        "valor_centavos",
        f"{PARSED_CENTAVOS} AS parsed_centavos",
    ).withColumn("verdict", expr(verdict_sql))


def audit_fuel_names(bronze: DataFrame) -> DataFrame:
    """List each fuel code's names and their period ranges, flagging fuel rule violations."""
    name_stats = bronze.groupBy("sigla_combustivel", "nome_combustivel").agg(
        count("*").alias("rows"),
        F.min(period_key()).alias("first_period"),
        F.max(period_key()).alias("last_period"),
    )
    code_totals = count("*").alias("names_of_code"), F.sum("rows").alias("code_rows")
    return with_group_aggregates(
        name_stats, ["sigla_combustivel"], *code_totals
    ).selectExpr(
        "sigla_combustivel",
        "nome_combustivel",
        "rows",
        "names_of_code",
        "code_rows",
        "names_of_code > 1 AS conflict",
        "first_period",
        "last_period",
    )
