"""Test the quality rules and the silver/quarantine/duplicates split. Invalid rows are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from motorlake.errors import SchemaError
from motorlake.operators import joins
from motorlake.operators.checkpoints import checkpoint, measure
from motorlake.quality import sql
from motorlake.quality.monitors import detect_volume_anomalies
from motorlake.quality.report import check_schema_drift, build_quality_report
from motorlake.quality.triage import (
    ValidationResult,
    find_duplicate_grain_rows,
    duplicate_rows,
    trusted_rows,
)
from motorlake.schema import BRONZE_SCHEMA
from motorlake.sources.tables import read_history
from tests.builders import make_bronze_df, files, price, values
from tests.support import (
    force_shuffle_joins,
    assert_matches_sql,
    get_data_dir,
    get_physical_plan,
    setting,
    measure_shuffle_rows,
)

RULE_VIOLATIONS = {
    "DQ-NULL-001": {"nome_marca": None},
    "DQ-NULL-002": {"zero_km": True},
    "DQ-TIME-001": {"mes_referencia": 13},
    "DQ-TIME-002": {"ano_modelo": 2028},
    "DQ-CODE-001": {"codigo": "000001-1\n"},
    "DQ-PRICE-001": {"centavos": 0},
    "DQ-PRICE-002": {"valor_formatado": "R$ 1,00"},
    "DQ-NULL-001|DQ-TIME-001": {"mes_referencia": None},
    "DQ-NULL-001|DQ-PRICE-001|DQ-PRICE-002": {"valor_centavos": None},
}


def test_quarantined_row_lists_all_violated_rules(spark):
    invalid_rows = [
        price(code=code, **overrides)
        for code, overrides in enumerate(RULE_VIOLATIONS.values())
    ]
    valid_rows = [
        price(code=50, ano_modelo=2027),
        price(code=51, ano_modelo=None, zero_km=True),
    ]
    result = ValidationResult(make_bronze_df(spark, invalid_rows + valid_rows))
    assert values(result.quarantine, "source_index", "dq_reasons") == list(
        enumerate(RULE_VIOLATIONS)
    )
    month_start = date(2026, 1, 1)
    silver_rows = values(result.silver, "ano_modelo", "data_referencia")
    assert silver_rows == [(None, month_start), (2027, month_start)]


def test_deduplication_keeps_first_occurrence_even_if_invalid(spark):
    result = ValidationResult(
        make_bronze_df(spark, [price(), price(code=2, centavos=0)] * 2 + [price()])
    )
    assert values(result.silver, "source_index") == [0]
    assert values(result.quarantine, "source_index", "dq_reasons") == [
        (1, "DQ-PRICE-001")
    ]
    assert values(result.duplicates, "source_index", "kept_index") == [
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_grain_collision_quarantines_both_valid_and_invalid_rows(spark):
    result = ValidationResult(
        make_bronze_df(spark, [price(), price(centavos=0), price()])
    )
    assert result.silver.isEmpty()
    assert values(result.quarantine, "dq_reasons") == [
        "DQ-GRAIN-001",
        "DQ-PRICE-001|DQ-GRAIN-001",
    ]


def test_renamed_fuel_fails_validation_across_history_but_passes_per_file(spark):
    rows = [price(202601), price(202602, nome_combustivel="Gasolina Comum")]
    assert trusted_rows(make_bronze_df(spark, rows)).isEmpty()
    assert trusted_rows(files(spark, rows), ["file_name"]).count() == 2


def test_quality_report_counts_raw_rows_except_for_grain_collisions(spark):
    report_df = build_quality_report(
        make_bronze_df(spark, [price(centavos=0)] * 3 + [price()])
    )
    assert values(
        report_df.filter("NOT passed"), "rule", "invalid_rows", "effective_action"
    ) == [
        ("DQ-DUP-001", 3, "DEDUPLICATE"),
        ("DQ-GRAIN-001", 2, "QUARANTINE"),
        ("DQ-PRICE-001", 3, "QUARANTINE"),
    ]


def test_missing_columns_report_only_schema_rule_and_abort_validation(spark):
    bronze_df = make_bronze_df(spark, [price()]).drop("zero_km", "codigo")
    report_rows = values(
        build_quality_report(bronze_df), "rule", "invalid_rows", "effective_action"
    )
    assert report_rows == [("DQ-SCHEMA-001", 2, "FAIL_PIPELINE")]
    assert check_schema_drift(bronze_df).first() == (
        "codigo,zero_km",
        "",
        True,
        None,
        None,
    )
    with pytest.raises(SchemaError, match="codigo, zero_km"):
        ValidationResult(bronze_df)


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    rows = [
        price(code=code, **{"lot no.": lot})
        for code, lot in [(1, 1), (1, 1), (2, 1), (2, 2)]
    ]
    bronze_df = make_bronze_df(spark, rows, f"{BRONZE_SCHEMA}, `lot no.` int")
    result = ValidationResult(bronze_df)
    assert values(result.silver, "source_index", "`lot no.`") == [(0, 1)]
    assert values(result.duplicates, "source_index", "`lot no.`") == [(1, 1)]
    assert values(result.quarantine, "source_index", "`lot no.`") == [(2, 1), (3, 2)]
    assert check_schema_drift(bronze_df).first() == ("", "lot no.", False, 4, 1)


def test_reserved_column_name_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="source_index"):
        ValidationResult(
            make_bronze_df(spark, [price()]).withColumn("source_index", lit(0))
        )


def test_drifted_types_are_coerced_and_nan_model_year_becomes_null(spark):
    bronze_df = make_bronze_df(spark, [price(ano_modelo=float("nan"), zero_km=True)])
    silver_df = trusted_rows(
        bronze_df.withColumn("mes_referencia", col("mes_referencia").cast("long"))
    )
    assert values(silver_df, "ano_modelo") == [None]
    assert {("mes_referencia", "int"), ("ano_modelo", "bigint")} <= set(
        silver_df.dtypes
    )


def test_validation_handles_skewed_duplicates_and_collisions_without_windows(
    spark, either_size
):
    skewed_df = (
        make_bronze_df(spark, [price()])
        .withColumn("row_id", expr("explode(sequence(0L, 29999L))"))
        .withColumn(
            "codigo", expr("printf('%06d-1', if(row_id % 3 = 2, row_id, row_id % 3))")
        )
        .withColumn(
            "nome_modelo", expr("if(row_id % 3 = 1, string(row_id), nome_modelo)")
        )
    )
    result = ValidationResult(skewed_df)
    counts = (
        result.ledger()
        .select("duplicate_rows", "quarantine_rows", "silver_rows")
        .first()
    )
    outputs = (result.duplicates, result.quarantine, result.silver)
    assert (
        counts == tuple(output.count() for output in outputs) == (9_999, 10_000, 10_001)
    )
    assert not any("Window" in get_physical_plan(output) for output in outputs)


def test_dot_inside_currency_symbol_makes_price_unparseable(spark):
    result = ValidationResult(
        make_bronze_df(spark, [price(valor_formatado="R.$ 50.000,00")])
    )
    assert values(result.quarantine, "dq_reasons") == ["DQ-PRICE-002"]


def test_validation_scans_bronze_twice_for_all_outputs(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    bronze_df = make_bronze_df(
        spark, [price(), price(), price(code=2), price(code=2, centavos=1)]
    )
    result = ValidationResult(bronze_df.mapInArrow(count_rows_read, bronze_df.schema))
    for output in (
        result.silver,
        result.quarantine,
        result.duplicates,
        result.ledger(),
    ):
        assert output.collect()
    assert rows_read.value == 2 * 4


def test_unique_grain_rows_are_not_shuffled(spark):
    bronze_df = checkpoint(
        make_bronze_df(spark, [price(code=code) for code in [*range(1, 41), 1]])
    )
    input_partitions = bronze_df.selectExpr("row_id", "spark_partition_id()").collect()
    output_partitions = (
        trusted_rows(bronze_df)
        .selectExpr("source_index", "spark_partition_id()")
        .collect()
    )
    assert len(output_partitions) == 40
    assert set(input_partitions[1:-1]) <= set(output_partitions)


def make_mostly_unique_rows(spark):
    """Build rows for 2,000 grain keys; the first 50 have exact duplicates and the next 50 collisions."""
    duplicate_grain_rows = [
        price(code=code, centavos=5_000_000 + code // 50) for code in range(100)
    ]
    return checkpoint(
        make_bronze_df(
            spark, [price(code=code) for code in range(2_000)] + duplicate_grain_rows
        )
    )


def test_unique_grain_rows_are_not_shuffled_when_duplicate_keys_exceed_broadcast_threshold(
    spark,
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        silver_df = trusted_rows(make_mostly_unique_rows(spark))
        assert values(silver_df, "source_index") == [*range(50), *range(100, 2_000)]
        assert sum(measure_shuffle_rows(silver_df)) < 1_000


def test_duplicate_grain_detection_shuffles_only_duplicate_grain_rows(spark):
    with force_shuffle_joins(spark):
        duplicate_grain_df = find_duplicate_grain_rows(make_mostly_unique_rows(spark))
        assert values(duplicate_grain_df, "row_id") == [
            *range(100),
            *range(2_000, 2_100),
        ]
        assert sum(measure_shuffle_rows(duplicate_grain_df)) < 1_000


def test_saturated_grain_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_ADDRESS_BITS", 1)
    bronze_df = make_mostly_unique_rows(spark)
    result = ValidationResult(bronze_df)
    assert values(result.silver, "source_index") == [*range(50), *range(100, 2_000)]
    assert values(result.quarantine, "source_index") == [
        *range(50, 100),
        *range(2_050, 2_100),
    ]
    assert values(result.duplicates, "source_index") == [*range(2_000, 2_050)]
    assert find_duplicate_grain_rows(bronze_df).count() == 200


@pytest.fixture
def measured_plans(monkeypatch):
    """Record the physical plan of each DataFrame that validation measures, in call order."""
    plans = []

    def measure_spy(df, *args):
        plans.append(get_physical_plan(df))
        return measure(df, *args)

    monkeypatch.setattr("motorlake.quality.triage.measure", measure_spy)
    return plans


def shuffles_by_code(plan):
    return any("Exchange" in line and "codigo" in line for line in plan.splitlines())


def test_validation_counts_rows_without_shuffling_grain_columns(spark, measured_plans):
    assert trusted_rows(make_mostly_unique_rows(spark)).count() == 1_950
    assert not shuffles_by_code(measured_plans[0])


def test_fingerprint_collisions_do_not_merge_distinct_grain_keys(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr("motorlake.quality.triage._FINGERPRINT_BITS", 2)
    result = ValidationResult(make_mostly_unique_rows(spark))
    assert values(result.silver, "source_index") == [*range(50), *range(100, 2_000)]
    assert values(result.quarantine, "source_index") == [
        *range(50, 100),
        *range(2_050, 2_100),
    ]
    assert values(result.duplicates, "source_index") == [*range(2_000, 2_050)]


def test_validated_rows_are_stored_with_zstd(spark):
    file_paths = ValidationResult(make_mostly_unique_rows(spark)).silver.inputFiles()
    assert {path.split(".")[-2] for path in file_paths} == {"zstd"}


def test_single_partition_output_can_be_read_in_parallel(spark, monkeypatch):
    monkeypatch.setattr("motorlake.quality.triage._MOST_ROWS_PER_FILE", 500)
    silver_df = ValidationResult(make_mostly_unique_rows(spark).coalesce(1)).silver
    assert values(silver_df, "source_index") == [*range(50), *range(100, 2_000)]
    partition_counts_df = (
        silver_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(values(partition_counts_df, "count")) <= 500


@pytest.mark.parametrize("bits", [2, 48])
def test_fingerprint_duplicate_detection_is_exact(
    spark, monkeypatch, measured_plans, bits
):
    monkeypatch.setattr("motorlake.quality.triage._FINGERPRINT_BITS", bits)
    bronze_df = make_mostly_unique_rows(spark)
    duplicates = values(duplicate_rows(bronze_df), "source_index", "kept_index")
    assert duplicates == [(2_000 + kept_index, kept_index) for kept_index in range(50)]
    assert values(find_duplicate_grain_rows(bronze_df), "row_id") == [
        *range(100),
        *range(2_000, 2_100),
    ]
    assert not any(map(shuffles_by_code, measured_plans))


def test_outputs_match_with_and_without_materialization(spark):
    rows = [price(), price(), price(code=2), price(code=2), price(code=2, centavos=1)]
    rows.append(price(code=3))
    materialized, lazy = (
        ValidationResult(make_bronze_df(spark, rows), stored=stored)
        for stored in (True, False)
    )
    assert materialized.ledger().first() == lazy.ledger().first()
    for output in ("silver", "quarantine", "duplicates"):
        expected = sorted(getattr(materialized, output).collect())
        assert len(expected) == 2
        assert sorted(getattr(lazy, output).collect()) == expected


def test_outputs_match_reference_sql_without_broadcast_joins(spark):
    data_dir = get_data_dir("sf0.01")
    history_df = read_history(spark, data_dir)
    with force_shuffle_joins(spark):
        result = ValidationResult(history_df)
        assert "bronze_history" not in " ".join(result.silver.inputFiles())
        assert_matches_sql(result.silver, sql.SILVER_ROWS, data_dir)
        assert_matches_sql(result.quarantine, sql.QUARANTINE_ROWS, data_dir)
        assert_matches_sql(result.duplicates, sql.DUPLICATE_AUDIT, data_dir)
        assert_matches_sql(trusted_rows(history_df), sql.SILVER_ROWS, data_dir)
        assert_matches_sql(duplicate_rows(history_df), sql.DUPLICATE_AUDIT, data_dir)


def test_only_volume_changes_outside_historical_range_are_anomalous(spark):
    def make_monthly_df(row_counts):
        return make_bronze_df(
            spark,
            [price(month) for month, count in row_counts.items() for _ in range(count)],
        )

    history_df = make_monthly_df({202510: 4, 202511: 8, 202512: 8})
    incoming_df = make_monthly_df({202512: 1, 202601: 16, 202603: 15})
    assert values(
        detect_volume_anomalies(history_df, incoming_df),
        "date_key",
        "change_pct",
        "anomalous",
    ) == [
        (202601, 100.0, False),
        (202603, -6.25, True),
    ]
