"""Tests for loading Silver and its audit tables: partitioning, validation, overwrites and recovery."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from motorlake.errors import OutputExistsError, SchemaError
from motorlake.lake.bronze import write_landing_files
from motorlake.lake.layout import DUPLICATES, QUARANTINE, SILVER
from motorlake.lake.silver import (
    SizedRows,
    count_stored_rows,
    read_silver,
    list_stored_months,
    write_months,
)
from motorlake.plans.loads import (
    load_files,
    load_history,
    load_pending,
    reprocess_months,
)
from motorlake.sources.storage import StagingArea
from tests.builders import make_bronze_df, get_file_mtimes, files, price, values
from tests.support import setting

COUNTS = ("date_key", "silver_rows", "quarantine_rows", "duplicate_rows")


def make_dirty_month(month):
    """Return a valid row, an exact duplicate and an invalid row that will be quarantined."""
    return [price(month), price(month), price(month, code=2, centavos=0)]


def list_month_partitions(lake, table):
    return sorted(
        "/".join(path.parts[-2:]) for path in Path(lake.path(table)).glob("year=*/m*")
    )


def test_history_is_partitioned_by_month_and_not_overwritten_by_default(spark, lake):
    history = make_bronze_df(
        spark, [price(202512), *make_dirty_month(202601), price(202613)]
    )
    assert load_history(lake, history).months == (202512, 202601)
    assert list_month_partitions(lake, SILVER) == [
        "year=2025/month=12",
        "year=2026/month=01",
    ]
    assert list_month_partitions(lake, QUARANTINE) == [
        "year=2026/month=01",
        "year=2026/month=13",
    ]
    assert list_month_partitions(lake, DUPLICATES) == ["year=2026/month=01"]
    audit_dfs = [
        spark.read.parquet(lake.path(table)) for table in (QUARANTINE, DUPLICATES)
    ]
    assert (
        len(
            {
                timestamp
                for df in audit_dfs
                for timestamp in values(df, "dq_processed_at")
            }
        )
        == 1
    )

    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(OutputExistsError, match="2025-12, 2026-01"):
        load_history(lake, history)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_history_overwrite_replaces_audit_rows_with_invalid_month(spark, lake):
    invalid_month_rows = [price(202613), price(202613), price(mes_referencia=None)]
    load_history(
        lake,
        make_bronze_df(
            spark, [*make_dirty_month(202512), price(), *invalid_month_rows]
        ),
    )
    load_history(lake, make_bronze_df(spark, [price()]), overwrite=True)
    for audit_table in (QUARANTINE, DUPLICATES):
        assert list_month_partitions(lake, audit_table) == ["year=2025/month=12"]


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, lake):
    load_files(lake, files(spark, [price(202601)]))
    load_files(lake, files(spark, [price(202602)]).withColumn("origem", lit("import")))
    assert values(read_silver(lake), "month", "origem") == [(1, None), (2, "import")]
    with pytest.raises(SchemaError, match="origem as string"):
        load_files(lake, files(spark, [price(202603)]).withColumn("origem", lit(7)))
    assert list_stored_months(lake) == [202601, 202602]


def test_month_without_valid_rows_blocks_entire_history_load(spark, lake):
    result = load_history(
        lake, make_bronze_df(spark, [price(202512), price(202601, centavos=0)])
    )
    assert result.failure == "No trusted rows in 2026-01."
    assert values(result.account, "mes_referencia", "blocks_load") == [
        (1, True),
        (12, False),
    ]
    assert get_file_mtimes(lake.root) == {}


def test_load_stops_at_first_file_without_valid_rows(spark, lake):
    rows = [price(202603), price(202602, centavos=0), price(202601)]
    result = load_files(lake, files(spark, rows))
    assert result.failure == "prices_2026_02.parquet cannot be loaded: empty_silver"
    assert list_stored_months(lake) == [202601]
    assert result.account.count() == 3
    assert not lake.has(QUARANTINE)


@pytest.mark.parametrize(
    ("months", "status"), [([202602], "shared_month"), ([202603, 202604], "bad_period")]
)
def test_file_with_overlapping_or_multiple_months_blocks_all_writes(
    spark, lake, months, status
):
    invalid_file_rows = [
        price(month, file_name="prices_odd.parquet") for month in months
    ]
    result = load_files(
        lake, files(spark, [price(202601), price(202602), *invalid_file_rows])
    )
    assert result.failure.endswith(status)
    assert get_file_mtimes(lake.root) == {}


def test_reprocessing_replaces_one_month_and_its_audits_and_archives_old_files(
    spark, lake
):
    load_history(
        lake, make_bronze_df(spark, make_dirty_month(202512) + make_dirty_month(202601))
    )
    redelivered_df = files(
        spark, [price(202601, code=7), price(202601, code=8), price(202602)]
    )
    with pytest.raises(OutputExistsError, match="2026-01"):
        reprocess_months(lake, redelivered_df)

    december_mtimes = get_file_mtimes(lake.path(f"{SILVER}/year=2025"))
    assert reprocess_months(lake, redelivered_df, overwrite=True).months == (202601,)
    assert values(count_stored_rows(lake), *COUNTS) == [
        (202512, 1, 1, 1),
        (202601, 2, 0, 0),
    ]
    assert get_file_mtimes(lake.path(f"{SILVER}/year=2025")) == december_mtimes
    archived_paths = Path(lake.root).glob("_replaced/*/*/year=2026/month=01")
    assert {path.parts[-3] for path in archived_paths} == {
        SILVER,
        QUARANTINE,
        DUPLICATES,
    }


def test_load_resumes_after_partially_published_month(spark, lake, monkeypatch):
    months = (202601, 202602, 202603)
    write_landing_files(
        lake, files(spark, [row for month in months for row in make_dirty_month(month)])
    )
    lake.storage.make_folder(lake.path(SILVER))
    original_publish = StagingArea.publish

    def crash_on_february(staging, name, replace=False):
        if name == f"{SILVER}/year=2026/month=02":
            raise SystemExit
        original_publish(staging, name, replace)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(StagingArea, "publish", crash_on_february)
        load_pending(lake)
    assert list_stored_months(lake) == [202601]
    assert "year=2026/month=02" in list_month_partitions(lake, QUARANTINE)

    january_mtimes = get_file_mtimes(lake.path(f"{SILVER}/year=2026/month=01"))
    assert load_pending(lake).months == (202602, 202603)
    assert values(count_stored_rows(lake), *COUNTS) == [
        (month, 1, 1, 1) for month in months
    ]
    assert get_file_mtimes(lake.path(f"{SILVER}/year=2026/month=01")) == january_mtimes

    mtimes_after_load = get_file_mtimes(lake.root)
    assert load_pending(lake) is None
    assert get_file_mtimes(lake.root) == mtimes_after_load


def test_only_large_months_are_split_into_multiple_files(spark, lake):
    df = spark.range(300_000).select(
        col("id").alias("source_index"),
        lit(2026).alias("ano_referencia"),
        expr(
            "CASE WHEN id % 1000 = 0 THEN 2 WHEN id = 1 THEN 3 ELSE 1 END AS mes_referencia"
        ),
    )
    write_months(lake, {SILVER: SizedRows(df, {202601: 299_699, 202602: 300})})
    partition_dirs = sorted(Path(lake.path(SILVER)).glob("year=*/month=*"))
    assert [len(list(path.glob("*.parquet"))) for path in partition_dirs] == [6, 1, 1]
    assert spark.read.parquet(lake.path(SILVER)).count() == 300_000


def test_large_load_targets_one_million_rows_per_write_task(spark, lake):
    df = spark.range(2_000).selectExpr(
        "id AS source_index", "2026 AS ano_referencia", "1 AS mes_referencia"
    )
    write_months(lake, {SILVER: SizedRows(df, {202601: 20_000_000})})
    assert len(list(Path(lake.path(SILVER)).rglob("*.zstd.parquet"))) == 20
    assert spark.read.parquet(lake.path(SILVER)).count() == 2_000


def test_large_load_read_parallelism_matches_write_parallelism(spark, lake, tmp_path):
    source_dir = str(tmp_path / "source")
    spark.range(4_000, numPartitions=1).selectExpr(
        "id AS source_index", "2026 AS ano_referencia", "1 AS mes_referencia"
    ).write.option("maxRecordsPerFile", 100).parquet(source_dir)
    df = spark.read.parquet(source_dir).withColumn("read_in", spark_partition_id())
    with setting(spark, "spark.sql.files.openCostInBytes", "1"):
        write_months(lake, {SILVER: SizedRows(df, {202601: 20_000_000})})
    partition_sizes = values(
        spark.read.parquet(lake.path(SILVER)).groupBy("read_in").count(), "count"
    )
    assert sum(partition_sizes) == 4_000
    assert max(partition_sizes) <= 4_000 / 20


def assert_split_in_runs(lake, expected_count):
    """Assert that Silver has ``expected_count`` rows in multiple files, with each 16-row block in one file."""
    silver_df = lake.spark.read.parquet(lake.path(SILVER))
    block_file_pairs = silver_df.selectExpr(
        "source_index div 16", "_metadata.file_path"
    ).collect()
    block_ids, paths = zip(*set(block_file_pairs), strict=True)
    assert len(block_file_pairs) == expected_count
    assert len(set(paths)) > 1
    assert len(block_ids) == len(set(block_ids))


def test_split_month_keeps_adjacent_rows_together(spark, lake):
    df = spark.range(320).selectExpr(
        "id AS source_index", "2026 AS ano_referencia", "1 AS mes_referencia"
    )
    write_months(lake, {SILVER: SizedRows(df, {202601: 3_000_000})})
    assert_split_in_runs(lake, 320)


def test_reprocessed_month_is_split_into_contiguous_blocks(spark, lake, monkeypatch):
    monkeypatch.setattr("motorlake.lake.silver._FEWEST_ROWS_PER_FILE", 40)
    load_history(lake, make_bronze_df(spark, [price()]))
    reprocess_months(
        lake, files(spark, [price(code=code) for code in range(160)]), overwrite=True
    )
    assert_split_in_runs(lake, 160)


def test_large_history_month_is_split_into_contiguous_blocks(spark, lake, monkeypatch):
    monkeypatch.setattr("motorlake.lake.silver._FEWEST_ROWS_PER_FILE", 40)
    load_history(lake, make_bronze_df(spark, [price(code=code) for code in range(160)]))
    assert_split_in_runs(lake, 160)
