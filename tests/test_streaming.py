"""Tests for streaming jobs with late-arriving rows, restarts and batch retries."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from motorlake.lake.bronze import write_landing_files
from motorlake.lake.silver import count_stored_rows, read_silver
from motorlake.operators.checkpoints import create_small_df
from motorlake.schema import BRONZE_SCHEMA, PRICE_SCHEMA
from motorlake.streaming import jobs, sinks
from motorlake.streaming.ingest import ingest_new_files
from motorlake.streaming.replay import replay
from motorlake.streaming.runtime import run_available_now, read_parquet_stream
from motorlake.streaming.sinks import AppendTable, UpsertTable
from tests.builders import (
    SNAPSHOT_SCHEMA,
    make_bronze_df,
    fact_row,
    files,
    price,
    star,
    values,
    vehicle,
)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a job on two batches. The second fails after writing its output and is then retried."""
    input_dir = str(tmp_path / "inbox")
    table_dir = str(tmp_path / "table")
    original_write = AppendTable.write

    def write_then_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        raise OSError("died before the batch was committed")

    def run_job(job, first_batch, second_batch, schema=SNAPSHOT_SCHEMA):
        def append_input(rows):
            create_small_df(spark, rows, schema).write.mode("append").parquet(input_dir)

        append_input(first_batch)
        job(read_parquet_stream(spark, input_dir, schema), table_dir)
        append_input(second_batch)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(AppendTable, "write", write_then_fail)
            job(read_parquet_stream(spark, input_dir, schema), table_dir)
        return job(read_parquet_stream(spark, input_dir, schema), table_dir)

    return run_job


def test_drops_duplicates_and_keeps_revisions_after_restart(feed):
    null_brand_row = price(nome_marca=None)
    second_batch = [
        null_brand_row,
        price(centavos=2),
        price(centavos=3, asset_name="a-Merged.parquet"),
    ]
    result_df = feed(
        jobs.keep_distinct_rows, [null_brand_row, null_brand_row], second_batch
    )
    assert values(result_df, "valor_centavos") == [2, 5_000_000]


def test_late_row_is_counted_without_replacing_latest_record(feed):
    first_batch = [price(202602, row_id=5), price(202601, code=2, row_id=6)]
    second_batch = [
        price(202601, row_id=1),
        price(202602, row_id=3),
        price(202603, centavos=0, row_id=7),
    ]
    result_df = feed(jobs.keep_latest_vehicles, first_batch, second_batch)
    assert values(result_df, "source_index", "observations") == [(3, 3), (6, 1)]


def test_quality_counts_include_each_batch_exactly_once(feed):
    invalid_row = price(valor_centavos=None, release_id=1)
    result_df = feed(
        jobs.keep_quality_counts, [invalid_row, price(release_id=1)], [invalid_row]
    )
    assert values(result_df, "rows", "price_001", "code_001", "faulty_rows") == [
        (3, 2, 0, 2)
    ]


def test_collision_is_reported_in_the_batch_that_detects_it(spark, feed, tmp_path):
    overrides = {"mes_referencia": 13, "ano_modelo": None}
    first_batch = [
        price(row_id=1, **overrides),
        price(row_id=2, **overrides),
        price(code=2, row_id=3),
    ]
    second_batch = [
        price(centavos=7, row_id=4, **overrides),
        price(code=2, row_id=5),
        price(row_id=6, **overrides),
    ]
    result_df = feed(jobs.keep_collisions, first_batch, second_batch)
    assert values(result_df, "variants", "rows", "first_row_id", "min_centavos") == [
        (2, 4, 1, 7)
    ]
    assert values(spark.read.parquet(str(tmp_path / "table/rows")), "batch") == [1]


def test_detects_late_collision_without_rereading_earlier_batches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"

    def run_collision_job():
        stream_df = read_parquet_stream(
            spark, str(input_dir), BRONZE_SCHEMA, files_per_batch=1
        )
        return jobs.keep_collisions(stream_df, str(table_dir), state_partitions=1)

    initial_df = make_bronze_df(
        spark, [price(code=code) for code in range(29)]
    ).coalesce(1)
    initial_df.write.option("maxRecordsPerFile", 1).parquet(str(input_dir))
    assert run_collision_job().isEmpty()
    for old_file in (
        *input_dir.glob("*.parquet"),
        *table_dir.glob("*/batch=[01]*/*.parquet"),
    ):
        old_file.write_text("spoilt for the test, to show that it is not read")
    make_bronze_df(spark, [price(code=0, centavos=7)]).write.mode("append").parquet(
        str(input_dir)
    )
    assert values(run_collision_job(), "codigo", "variants", "min_centavos") == [
        ("000000-1", 2, 7)
    ]
    assert {path.name for path in table_dir.iterdir()} == {
        "progress",
        "rows",
        "_staging",
    }
    assert len(list(table_dir.glob("rows/batch=*"))) == 30


def test_market_totals_include_each_batch_exactly_once(spark, feed):
    dimensions = star(spark, [202601, 202602], [vehicle(1)], [])
    result_df = feed(
        lambda prices_df, table_dir: jobs.upsert_market_totals(
            prices_df, table_dir, dimensions
        ),
        [fact_row(202601, 1, 10), fact_row(202602, 1, 50)],
        [fact_row(202601, 1, 30), fact_row(202603, 1, 1), fact_row(202601, 2, 1)],
        PRICE_SCHEMA,
    )
    totals = values(result_df, "date_key", "rows", "mean_price_brl")
    assert totals == [(202601, 2, 20.0), (202602, 1, 50.0)]


def test_ingests_first_usable_file_per_month_in_full(spark, lake):
    rows = [
        price(202602, centavos=0, file_name="prices_c.parquet"),
        *[price(202602, file_name="prices_b.parquet")] * 3,
        price(202602, code=2, file_name="prices_a.parquet"),
    ]
    write_landing_files(lake, files(spark, rows).repartitionByRange(5, "row_id"))
    # Simulate a partial download, which is not a valid Parquet file.
    Path(lake.landing.path, "prices_2026_03.part").write_text("half a download")
    assert ingest_new_files(lake) == [202602]

    late_rows = [price(202601), price(202601), price(202602, code=3)]
    write_landing_files(lake, files(spark, late_rows).repartitionByRange(3, "row_id"))
    assert ingest_new_files(lake, files_per_batch=1) == [202601]
    assert ingest_new_files(lake) == []
    assert values(read_silver(lake), "file_name") == [
        "prices_2026_01.parquet",
        "prices_b.parquet",
    ]
    assert values(count_stored_rows(lake), "date_key", "duplicate_rows") == [
        (202601, 1),
        (202602, 2),
    ]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_monthly_file_selection_is_independent_of_batch_size(
    spark, lake, files_per_batch
):
    write_landing_files(
        lake, files(spark, [price(row_id=9, file_name="prices_landed_first.parquet")])
    )
    write_landing_files(
        lake, files(spark, [price(row_id=1, file_name="prices_sent_first.parquet")])
    )
    ingest_new_files(lake, files_per_batch)
    assert values(read_silver(lake), "file_name") == ["prices_sent_first.parquet"]


def test_upsert_table_read_skips_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    changes = [{None: 1, "a": 1}, {"a": 2, "b": 2}, {"b": 3}, {"a": 4}]
    batches = [
        create_small_df(
            spark, ({"k": k, "v": v} for k, v in updates.items()), "k string, v int"
        )
        for updates in changes
    ]
    table = UpsertTable(spark, str(tmp_path), batches[0].schema, ["k"])
    for batch_id, batch_df in enumerate(batches):
        table.write(batch_df, batch_id)
    assert dict(table.read(as_of=1).collect()) == {None: 1, "a": 2, "b": 2}
    for old_file in tmp_path.glob("rows/batch=[01]/*.parquet"):
        old_file.write_text("spoilt for the test, to show that it is not read")
    assert dict(table.read().collect()) == {None: 1, "a": 4, "b": 3}


@pytest.mark.parametrize("partitions", [[], ["part"]])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, partitions):
    source_df = spark.range(1000, numPartitions=1).selectExpr("id", "id % 6 AS part")
    source_df.write.partitionBy(*partitions).parquet(str(tmp_path / "table"))
    batches, original_conf = [], spark.conf.getAll
    stream = replay(spark, str(tmp_path / "table"), "id bigint, part bigint")
    run_available_now(
        stream,
        str(tmp_path / "progress"),
        lambda df, _: batches.append(df.collect()),
        3,
    )
    assert 3 <= len(batches) <= 6
    assert sorted(sum(batches, [])) == source_df.collect()
    assert spark.conf.getAll == original_conf


def test_replay_limits_batch_size_for_large_tables(spark, tmp_path):
    spark.range(16_000, numPartitions=16).write.parquet(str(tmp_path / "table"))
    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.glob("table/*.parquet")
    )
    stream = replay(
        spark, str(tmp_path / "table"), "id bigint", batch_bytes=2 * max_file_bytes
    )
    batch_sizes = []
    run_available_now(
        stream, str(tmp_path / "progress"), lambda df, _: batch_sizes.append(df.count())
    )
    assert (max(batch_sizes), sum(batch_sizes)) == (2000, 16_000)
