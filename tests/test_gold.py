"""Tests for building, validating and publishing the star schema, catalog and vehicle registry."""

import re
import shutil
from pathlib import Path

import pytest

from motorlake.cli import main
from motorlake.errors import (
    OutputExistsError,
    IncompleteLakeError,
    IntegrityError,
    SchemaError,
)
from motorlake.lake.bronze import write_landing_files
from motorlake.lake.catalog import open_catalog, refresh_catalog
from motorlake.lake.gold import StarBuildResult, build_star, read_star
from motorlake.lake.layout import CATALOG, FACTS, GOLD, STALE_MARKER, SILVER, Lake
from motorlake.lake.registry import (
    merge_into_registry,
    read_registry,
    initialize_registry,
)
from motorlake.lake.silver import SizedRows, build_inventory, write_months
from motorlake.operators.checkpoints import checkpoint, create_small_df
from motorlake.plans.append import AppendResult, append_months
from motorlake.plans.incremental import Run, update_lake
from motorlake.schema import PRICE_SCHEMA, SILVER_SCHEMA
from motorlake.sources.storage import StagingArea
from motorlake.star import dimensions, views
from motorlake.star.dimensions import (
    build_label_history,
    get_latest_row_candidates,
    merge_vehicles,
    build_price_facts,
    vehicle_dimension,
    build_vehicles_and_months,
)
from motorlake.star.integrity import audit_keys
from motorlake.star.queries import gold_dim_vehicle
from tests.builders import (
    make_bronze_df,
    fact_row,
    get_file_mtimes,
    files,
    price,
    values,
)
from tests.support import get_physical_plan, measure_shuffle_rows

NEW_VEHICLE = {"ano_modelo": None, "zero_km": True}


def silver(spark, rows):
    return create_small_df(
        spark, ({"source_index": i, **r} for i, r in enumerate(rows)), SILVER_SCHEMA
    )


def write_silver_rows(lake, rows):
    write_months(lake, {SILVER: SizedRows(silver(lake.spark, rows), {})})


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    rows = [
        price(202602, nome_marca="Aurora Nova"),
        price(202601),
        price(202602, **NEW_VEHICLE),
    ]
    write_silver_rows(lake, [*rows, price(202602, centavos=8_000_000, ano_modelo=2019)])
    build_result = build_star(lake)
    refresh_catalog(lake)
    return lake, build_result


@pytest.fixture
def built(first_build, lake):
    shutil.copytree(first_build[0].root, lake.root)
    return lake


def test_vehicles_get_sequential_keys_and_latest_labels(first_build):
    lake, build_result = first_build
    assert build_result == StarBuildResult(2, 3, 4, 202601, 202602)
    star = read_star(lake)
    assert values(star.vehicles, "vehicle_key", "ano_modelo", "nome_marca") == [
        (1, 2019, "Aurora"),
        (2, 2020, "Aurora Nova"),
        (3, None, "Aurora"),
    ]
    assert values(star.prices, "vehicle_key") == [1, 2, 2, 3]


def test_rebuilding_existing_star_requires_overwrite(built):
    with pytest.raises(OutputExistsError):
        build_star(built)


def test_build_rejects_empty_silver_or_missing_columns(spark, lake):
    with pytest.raises(IncompleteLakeError, match="Silver is empty"):
        build_star(lake)
    write_months(
        lake, {SILVER: SizedRows(silver(spark, [price()]).drop("zero_km"), {})}
    )
    with pytest.raises(SchemaError, match="zero_km"):
        build_star(lake)


def test_build_rejects_gap_and_reports_missing_months(lake):
    write_silver_rows(lake, [price(202511), price(202602)])
    with pytest.raises(IncompleteLakeError, match="2025-12, 2026-01"):
        build_star(lake)
    assert values(build_inventory(lake), "month", "missing_before") == [(2, 2), (11, 0)]


def test_failed_rebuild_leaves_published_star_unchanged(built):
    write_silver_rows(built, [price(202603), price(202603)])
    mtimes_before = get_file_mtimes(built.root)
    with pytest.raises(IntegrityError, match="twice in one month"):
        build_star(built, overwrite=True)
    assert get_file_mtimes(built.root) == mtimes_before


@pytest.mark.parametrize(
    ("folder", "with_rows", "message"),
    [
        ("month=03", False, "empty"),
        ("month=03", True, "other months"),
        ("month=2", True, "twice"),
    ],
)
def test_inventory_rejects_invalid_silver_partitions(built, folder, with_rows, message):
    year_dir = Path(built.path(SILVER), "year=2026")
    ignore = None if with_rows else shutil.ignore_patterns("*")
    shutil.copytree(year_dir / "month=02", year_dir / folder, ignore=ignore)
    with pytest.raises(IntegrityError, match=message):
        build_inventory(built)


def test_new_session_opens_catalog_without_writing(spark, built):
    mtimes_before = get_file_mtimes(built.root)
    session = spark.newSession()
    assert len(open_catalog(Lake(session, built.root))) == 9
    assert values(session.table("silver_prices"), "year", "month")[0] == (2026, 1)
    summary = values(
        session.table("vw_monthly_market_summary"), "rows", "median_price_brl"
    )
    assert summary == [(1, 50_000.0), (3, 50_000.0)]
    assert get_file_mtimes(built.root) == mtimes_before


def test_reconciliation_reports_every_failure(spark, built):
    write_silver_rows(built, [price(202603, code) for code in range(3)])
    orphan_df = create_small_df(spark, [fact_row(202601, 99, 1)], PRICE_SCHEMA)
    orphan_df.write.mode("append").partitionBy("date_key").parquet(built.path(FACTS))
    error_pattern = (
        "Silver has 7 rows, the star 5.*different months.*orphan_vehicle_keys=1"
    )
    with pytest.raises(IntegrityError, match=error_pattern):
        refresh_catalog(built)
    with pytest.raises(IncompleteLakeError, match="no verified catalog"):
        open_catalog(built)


def test_update_rebuilds_only_missing_outputs(built):
    mtimes_before = get_file_mtimes(built.root)
    assert update_lake(built) == Run()
    assert get_file_mtimes(built.root) == mtimes_before

    fact_mtimes = get_file_mtimes(built.path(FACTS))
    silver_mtimes = get_file_mtimes(built.path(SILVER))
    Path(built.path(CATALOG)).unlink()
    assert update_lake(built) == Run(catalog_refreshed=True)
    assert get_file_mtimes(built.path(FACTS)) == fact_mtimes

    with built.staging() as staging:
        staging.archive(FACTS)
    with pytest.raises(IncompleteLakeError, match="fct_prices"):
        refresh_catalog(built)
    assert update_lake(built) == Run(gold_rebuilt=True, catalog_refreshed=True)
    assert get_file_mtimes(built.path(SILVER)) == silver_mtimes


def test_next_run_recovers_from_interruption_between_silver_and_gold(spark, built):
    write_silver_rows(built, [price(202603)])
    assert update_lake(built, with_gold=False) == Run()
    with pytest.raises(IncompleteLakeError, match="out of date for 2026-03"):
        open_catalog(built)
    assert main(["--lake", built.root, "sql", "SELECT 1"], spark) == 1
    assert (
        main(["--lake", built.root, "--source", built.root, "report-model"], spark) == 1
    )
    assert update_lake(built) == Run(gold_rebuilt=True, catalog_refreshed=True)
    assert spark.table("fct_prices").count() == 5
    assert list(Path(built.root).glob(f"_replaced/*/{GOLD}"))


def test_price_facts_are_keyed_and_partitioned_by_year_in_one_shuffle(
    spark, either_size
):
    months = (202511, 202512, 202601)
    silver_df = silver(
        spark,
        [price(month, code, **NEW_VEHICLE) for month in months for code in range(40)],
    )
    vehicles = checkpoint(vehicle_dimension(silver_df))
    facts = build_price_facts(silver_df, vehicles, {2025: 2_000_000, 2026: 40})
    expected = [(month, key) for month in months for key in range(1, 41)]
    assert values(facts, "date_key", "vehicle_key") == expected
    assert sorted(measure_shuffle_rows(facts)) == [2 * 40, 3 * 40]
    partition_years = set(
        facts.selectExpr("spark_partition_id()", "date_key div 100").collect()
    )
    assert partition_years == {(0, 2025), (1, 2025), (2, 2025), (3, 2025), (4, 2026)}


def test_build_audit_partitions_by_vehicle_and_scales_with_row_count(lake, monkeypatch):
    plans = []

    def spy_audit_keys(star):
        plans.append(get_physical_plan(audit_keys(star)))
        return audit_keys(star)

    monkeypatch.setattr("motorlake.lake.gold.audit_keys", spy_audit_keys)
    monkeypatch.setattr("motorlake.lake.gold._MOST_AUDITED_PER_TASK", 4)
    write_silver_rows(
        lake, [price(month, code) for month in (202601, 202602) for code in range(40)]
    )
    assert build_star(lake) == StarBuildResult(2, 40, 80, 202601, 202602)
    assert re.search(r"hashpartitioning\(vehicle_key#\w+, 20\)", plans[0])
    assert "hashpartitioning(date_key" not in plans[0]


def test_catalog_audit_partitions_stored_facts_by_vehicle(built, monkeypatch):
    plans = []

    def spy_audit_keys(star):
        plans.append(get_physical_plan(audit_keys(star)))
        return audit_keys(star)

    monkeypatch.setattr("motorlake.lake.catalog.audit_keys", spy_audit_keys)
    result = refresh_catalog(built)
    assert (result["fact_rows"], result["vehicle_rows"]) == (4, 3)
    assert "hashpartitioning(vehicle_key" in plans[0]
    assert "hashpartitioning(date_key" not in plans[0]


def test_build_aggregates_only_latest_month_labels_per_vehicle(lake, monkeypatch):
    input_counts = []

    def spy_vehicle_dimension(df):
        input_counts.append(df.count())
        return vehicle_dimension(df)

    monkeypatch.setattr("motorlake.lake.gold.vehicle_dimension", spy_vehicle_dimension)
    active_rows = [
        price(202600 + month, nome_marca=f"Aurora {month}") for month in (1, 2, 3, 4)
    ]
    delisted_rows = [
        price(202600 + month, nome_marca=f"Aurora {month}", **NEW_VEHICLE)
        for month in (1, 3)
    ]
    write_silver_rows(lake, active_rows + delisted_rows)
    build_star(lake)
    labels = values(read_star(lake).vehicles, "vehicle_key", "ano_modelo", "nome_marca")
    assert labels == [(1, 2020, "Aurora 4"), (2, None, "Aurora 3")]
    assert input_counts == [2]


def make_monthly_brand_changes():
    """Return rows for two vehicles whose brand changes monthly; the zero-km one is delisted after March."""
    active_rows = [
        price(202600 + month, nome_marca=f"Aurora {month}") for month in (1, 2, 3, 4)
    ]
    return active_rows + [
        price(202600 + month, nome_marca=f"Aurora {month}", **NEW_VEHICLE)
        for month in (1, 3)
    ]


def test_latest_row_candidates_shuffle_once_by_code_not_model_year(spark):
    latest_df = get_latest_row_candidates(
        checkpoint(silver(spark, make_monthly_brand_changes()))
    )
    assert values(latest_df, "ano_modelo", "nome_marca") == [
        (None, "Aurora 3"),
        (2020, "Aurora 4"),
    ]
    shuffles = re.findall(r"hashpartitioning\(codigo.*", get_physical_plan(latest_df))
    assert len(shuffles) == 1
    assert "ano_modelo" not in shuffles[0]


@pytest.fixture
def compared_brands(monkeypatch):
    """Record the brands of the input rows for each call to ``_latest_labels``."""
    brands = []
    original_latest_labels = dimensions._latest_labels

    def spy_latest_labels(rows, recency):
        brands.append(values(rows, "nome_marca"))
        return original_latest_labels(rows, recency)

    monkeypatch.setattr(dimensions, "_latest_labels", spy_latest_labels)
    return brands


def test_gold_dim_vehicle_aggregates_only_latest_labels(
    spark, tmp_path, compared_brands
):
    invalid_row = price(202605, centavos=0, nome_marca="Aurora 5")
    history = make_bronze_df(spark, [*make_monthly_brand_changes(), invalid_row])
    history.write.parquet(str(tmp_path / "bronze_history.parquet"))
    vehicles = gold_dim_vehicle(spark, str(tmp_path))
    assert values(vehicles, "vehicle_key", "nome_marca") == [
        (1, "Aurora 4"),
        (2, "Aurora 3"),
    ]
    assert compared_brands == [["Aurora 3", "Aurora 4"]]


def test_dimensions_cover_all_months_but_aggregate_only_latest_labels(
    spark, compared_brands
):
    vehicles, months = build_vehicles_and_months(
        silver(spark, make_monthly_brand_changes())
    )
    assert values(vehicles, "vehicle_key", "nome_marca", "last_seen") == [
        (1, "Aurora 4", 202604),
        (2, "Aurora 3", 202603),
    ]
    assert values(months, "date_key") == [202601, 202602, 202603, 202604]
    assert compared_brands == [["Aurora 3", "Aurora 4"]]


def test_merge_evaluates_incoming_rows_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    existing_df = vehicle_dimension(
        silver(spark, [price(202601), price(202601, code=2)])
    )
    incoming_df = silver(
        spark,
        [price(202602), price(202603, nome_marca="Nova"), price(202602, **NEW_VEHICLE)],
    )
    merged = merge_vehicles(
        existing_df, incoming_df.mapInArrow(count_rows, incoming_df.schema)
    ).collect()
    changes = sorted((row.vehicle_key, row.change) for row in merged)
    assert changes == [(1, "updated"), (2, "unchanged"), (3, "inserted")]
    assert rows_read.value == 3


def get_fact_scans(df):
    """Execute the query and return the fact table scans in its final physical plan."""
    df.collect()
    final_plan, _, _ = get_physical_plan(df).partition("Initial Plan")
    return re.findall(r"FileScan parquet \[vehicle_key\S*date_key#.*", final_plan)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (audit_keys, 1),
        (views.market_by_type, 1),
        (views.latest_brands, 1),
        (views.market_by_month, 2),
    ],
)
def test_queries_avoid_redundant_fact_scans(first_build, either_size, query, scans):
    assert len(get_fact_scans(query(read_star(first_build[0])))) == scans


def test_fact_scans_prune_month_partitions(first_build):
    star = read_star(first_build[0])
    (latest_scan,) = get_fact_scans(views.latest_brands(star))
    (sliced_scan,) = get_fact_scans(star.sliced(last_month=202601).facts().rows)
    assert re.search(r"PartitionFilters: \[[^]]*= 202602", latest_scan)
    assert re.search(r"PartitionFilters: \[[^]]*= 202601", sliced_scan)


def test_append_preserves_facts_and_keys_and_resumes_after_crash(
    spark, built, monkeypatch
):
    march_rows = [price(202603, code=0), price(202603, nome_marca="Aurora Novíssima")]
    write_landing_files(
        built, files(spark, [price(202602, centavos=1), *march_rows, price(202605)])
    )
    fact_mtimes = get_file_mtimes(built.path(FACTS))
    original_archive = StagingArea.archive

    def crash_on_stale_marker(staging, name):
        if name == STALE_MARKER:
            raise SystemExit
        original_archive(staging, name)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(StagingArea, "archive", crash_on_stale_marker)
        append_months(built)
    with pytest.raises(IncompleteLakeError):
        open_catalog(built)

    assert append_months(built) == AppendResult(months=(202603,), waiting_for=202604)
    assert fact_mtimes.items() < get_file_mtimes(built.path(FACTS)).items()
    assert values(spark.table("fct_prices"), "vehicle_key") == [1, 2, 2, 2, 3, 4]
    assert values(spark.table("dim_vehicle"), "vehicle_key", "codigo", "nome_marca")[
        1::2
    ] == [
        (2, "000001-1", "Aurora Novíssima"),
        (4, "000000-1", "Aurora"),
    ]
    mtimes_after_append = get_file_mtimes(built.root)
    assert append_months(built) == AppendResult(waiting_for=202604)
    assert get_file_mtimes(built.root) == mtimes_after_append


def test_registry_merge_preserves_keys_and_is_idempotent(spark, lake):
    initialize_registry(
        lake, silver(spark, [price(202601, code, **NEW_VEHICLE) for code in (2, 4, 6)])
    )
    incoming_rows = [
        price(202602, 1),
        price(202602, 2, nome_marca="Earlier Row", **NEW_VEHICLE),
        price(202602, 2, nome_marca="Renamed", **NEW_VEHICLE),
        price(202512, 4, nome_marca="Older Month", **NEW_VEHICLE),
        price(202601, 6, nome_marca="Known Month", **NEW_VEHICLE),
    ]
    assert merge_into_registry(lake, silver(spark, incoming_rows))
    assert not merge_into_registry(lake, silver(spark, incoming_rows))
    assert values(
        read_registry(lake), "vehicle_key", "nome_marca", "last_seen", "change"
    ) == [
        (1, "Renamed", 202602, "updated"),
        (2, "Aurora", 202601, "unchanged"),
        (3, "Aurora", 202601, "unchanged"),
        (4, "Aurora", 202602, "inserted"),
    ]
    with pytest.raises(OutputExistsError):
        initialize_registry(lake, silver(spark, incoming_rows))


def test_registry_merge_aggregates_only_latest_labels_of_new_months(
    spark, lake, compared_brands
):
    initialize_registry(lake, silver(spark, [price(202512)]))
    assert merge_into_registry(lake, silver(spark, make_monthly_brand_changes()))
    assert not merge_into_registry(lake, silver(spark, [price(202602)]))
    assert values(
        read_registry(lake), "vehicle_key", "nome_marca", "last_seen", "change"
    ) == [
        (1, "Aurora 4", 202604, "updated"),
        (2, "Aurora 3", 202603, "inserted"),
    ]
    assert compared_brands == [["Aurora"], ["Aurora 3", "Aurora 4"]]


def test_reverted_labels_start_new_version(spark):
    brands = {202601: "A", 202603: "A", 202604: "B", 202605: "A"}
    versions = build_label_history(
        silver(spark, [price(m, nome_marca=b) for m, b in brands.items()])
    )
    assert values(
        versions, "version", "nome_marca", "last_period", "months", "is_current"
    ) == [
        (1, "A", 202603, 2, False),
        (2, "B", 202604, 1, False),
        (3, "A", 202605, 1, True),
    ]
