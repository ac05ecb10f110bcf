"""Tests for the bootstrap, catch-up and incremental jobs, run directly and through the CLI."""

import json
from functools import partial
from pathlib import Path

import pytest

from motorlake.cli import main
from motorlake.errors import OutputExistsError, IntakeError
from motorlake.lake.bronze import (
    get_history_watermark,
    write_landing_files,
    promote_snapshot,
)
from motorlake.lake.layout import CATALOG, HISTORY, LAYERS, Lake
from motorlake.lake.silver import count_stored_rows
from motorlake.plans.bootstrap import bootstrap, bootstrap_from_release
from motorlake.plans.catch_up import extract_missing_months
from motorlake.plans.corrections import CorrectionResult, correct_month, reprocess_lake
from motorlake.plans.incremental import run_incremental
from tests.awkward import write_data_dir
from tests.builders import (
    make_bronze_df,
    get_file_mtimes,
    files,
    price,
    release,
    make_releases_df,
    make_snapshots_df,
    values,
)


def make_published_releases(last_release):
    """Build monthly 2026 releases 1 to ``last_release``, each revising all earlier prices."""
    release_ids = range(1, last_release + 1)
    return {
        "source_releases": [
            release(release_id, f"v2026.{release_id:02d}.0")
            for release_id in release_ids
        ],
        "release_rows": [
            price(202600 + month, centavos=100 * release_id, release_id=release_id)
            for release_id in release_ids
            for month in range(1, release_id + 1)
        ],
        "inflation_responses": [
            {"response_id": 1, "body": '[{"data":"01/01/2026","valor":1}]'}
        ],
    }


@pytest.mark.parametrize(
    ("rows", "status"),
    [
        ([price(202602)], "wrong_release"),
        ([price(202603), price(202604, centavos=0)], "wrong_release"),
        ([price(202601, centavos=0), price(202603)], "empty_month"),
        ([price(202601), price(202603)], "month_gap"),
    ],
)
def test_bootstrap_rejects_invalid_history_without_writing(spark, lake, rows, status):
    result = bootstrap(lake, make_bronze_df(spark, rows), release_month=202603)
    assert (result.status, result.fact_rows) == (status, None)
    assert get_file_mtimes(lake.root) == {}


def test_each_month_is_extracted_once_from_its_own_release(spark, lake):
    tables = make_published_releases(3)
    inputs = make_releases_df(spark, tables["source_releases"]), make_snapshots_df(
        spark, tables["release_rows"]
    )
    assert extract_missing_months(lake, *inputs, watermark=202601).months == (
        202602,
        202603,
    )
    landing_df = lake.landing.read(list(lake.landing.price_files()))
    assert values(landing_df, "file_name", "valor_centavos") == [
        ("prices_2026_02.parquet", 200),
        ("prices_2026_03.parquet", 300),
    ]
    mtimes_before = get_file_mtimes(lake.root)
    assert extract_missing_months(lake, *inputs, watermark=202601).account.isEmpty()
    assert get_file_mtimes(lake.root) == mtimes_before


def test_extraction_stops_at_first_unavailable_month(spark, lake):
    tables = make_published_releases(4)
    tables["source_releases"][2] = release(3, "v2026.03.0", ["only-merged.parquet"])
    snapshots_df = make_snapshots_df(spark, tables["release_rows"]).filter(
        "release_id <> 2"
    )
    result = extract_missing_months(
        lake,
        make_releases_df(spark, tables["source_releases"]),
        snapshots_df,
        watermark=None,
    )
    statuses = [status for _, status in values(result.account, "date_key", "status")]
    assert statuses == ["ok", "no_rows", "no_asset", "ok"]
    assert list(lake.landing.price_files()) == ["prices_2026_01.parquet"]
    assert result.failure == "2026-02 cannot be extracted: no_rows"


def test_skipped_release_fails_run_before_any_write(spark, lake):
    tables = make_published_releases(3)
    releases_df = make_releases_df(spark, tables["source_releases"]).filter(
        "release_id <> 2"
    )
    with pytest.raises(IntakeError, match="skipped 2026-02"):
        run_incremental(
            lake,
            releases_df,
            make_snapshots_df(spark, tables["release_rows"]),
            watermark=202512,
        )
    assert get_file_mtimes(lake.root) == {}


def test_promoted_snapshot_is_revalidated_and_replaced_only_with_overwrite(spark, lake):
    tables = make_published_releases(2)
    inputs = make_snapshots_df(spark, tables["release_rows"]), make_releases_df(
        spark, tables["source_releases"]
    )
    make_bronze_df(spark, [price(202601)]).write.parquet(
        lake.path(f"{HISTORY}/history_2026_02.parquet")
    )
    with pytest.raises(IntakeError, match="does not end at"):
        promote_snapshot(lake, *inputs)
    promote_snapshot(lake, *inputs, overwrite=True)
    assert get_history_watermark(lake) == 202602
    mtimes_before = get_file_mtimes(lake.root)
    promote_snapshot(lake, *inputs)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_bootstrap_does_not_fall_back_to_older_snapshot(spark, lake):
    snapshots_df = make_snapshots_df(spark, make_published_releases(1)["release_rows"])
    with pytest.raises(IntakeError, match="newest release"):
        bootstrap_from_release(
            lake,
            snapshots_df,
            make_releases_df(spark, make_published_releases(2)["source_releases"]),
        )


def test_month_correction_uses_requested_patch_and_requires_overwrite(spark, lake):
    releases = [
        release(1, "v2026.01.0"),
        release(2, "v2026.01.1"),
        release(3, "v2026.01.2"),
    ]
    releases += [
        release(4, "v2026.01.3", assets=None),
        release(5, "v2026.01.4", draft=True),
    ]
    rows = [price(centavos=100, release_id=1)] * 2 + [price(centavos=200, release_id=2)]
    run_correction = partial(
        correct_month,
        lake,
        make_releases_df(spark, releases),
        make_snapshots_df(spark, rows),
    )
    write_landing_files(
        lake, files(spark, [price(202603, file_name="prices_2026_02.parquet")])
    )
    assert run_correction(202601) == CorrectionResult("extracted", reloaded=True)

    mtimes_before = get_file_mtimes(lake.root)
    rejections = [
        run_correction(202601, 1),
        run_correction(202602),
        *(run_correction(202601, n, True) for n in (2, 3, 4)),
    ]
    statuses = ["already_exists", "wrong_month", "no_rows", "no_asset", "no_release"]
    assert (
        rejections == list(map(CorrectionResult, statuses))
        and get_file_mtimes(lake.root) == mtimes_before
    )

    assert run_correction(202601, 1, overwrite=True).reloaded
    assert values(lake.landing.read(["prices_2026_01.parquet"]), "valor_centavos") == [
        200
    ]
    assert values(count_stored_rows(lake), "total_centavos", "duplicate_rows") == [
        (200, 0)
    ]


def test_each_layer_supports_separate_root_path(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "unused"), {name: str(tmp_path / name) for name in LAYERS}
    )
    history = [
        price(202512),
        price(202512),
        price(202512, 2, centavos=0),
        price(202601),
    ]
    bootstrap(lake, make_bronze_df(spark, history), release_month=202601)
    assert get_history_watermark(lake) == 202601
    assert {path.name for path in tmp_path.iterdir()} == LAYERS.keys() - {"monthly"}

    tables = make_published_releases(2)
    inputs = make_snapshots_df(spark, tables["release_rows"]), make_releases_df(
        spark, tables["source_releases"]
    )
    with pytest.raises(OutputExistsError, match="2026-01"):
        reprocess_lake(lake, *inputs)
    assert reprocess_lake(lake, *inputs, overwrite=True).status == "ok"
    assert values(spark.table("fct_prices"), "valor_centavos") == [200, 200, 5_000_000]
    catalog_record = json.loads((tmp_path / "catalog" / CATALOG).read_text())
    assert (
        catalog_record["reconciliation"]["fact_rows"],
        get_history_watermark(lake),
    ) == (3, 202602)


def test_named_query_runs_without_lake(spark, tmp_path, capsys):
    source_dir = write_data_dir(spark, tmp_path, make_published_releases(2))
    assert main(["--source", source_dir, "query", "release_selection"], spark) == 0
    assert "v2026.02.0" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["--source", source_dir, "bootstrap"], spark)
    assert "needs --lake" in capsys.readouterr().err


def test_cli_lake_lifecycle_end_to_end(spark, lake, tmp_path, capsys):
    def run_cli(*args):
        exit_code = main(["--lake", lake.root, *args], spark)
        stdout = capsys.readouterr().out
        return exit_code, json.loads(stdout) if stdout else None

    assert run_cli("bootstrap") == (1, None)
    february_args = (
        "--source",
        write_data_dir(spark, tmp_path / "february", make_published_releases(2)),
    )
    exit_code, bootstrap_result = run_cli(*february_args, "bootstrap")
    assert (exit_code, bootstrap_result["status"], bootstrap_result["fact_rows"]) == (
        0,
        "ok",
        2,
    )
    assert run_cli("bootstrap") == (1, None)

    write_landing_files(lake, files(spark, [price(202601, centavos=111)]))
    assert run_cli("reprocess", "prices_2026_01.parquet", "--overwrite")[1][
        "replaced"
    ] == [202601]

    march_args = (
        "--source",
        write_data_dir(spark, tmp_path / "march", make_published_releases(3)),
    )
    _, run_result = run_cli(*march_args)
    assert list(run_result.values())[:4] == [[202603], [202603], True, True]
    (month_summary,) = run_result["months"]
    assert month_summary["release_tag"] == "v2026.03.0"
    assert (month_summary["silver_rows"], month_summary["failed_rules"]) == (1, "")
    assert month_summary["locations"] == {
        "silver": f"{lake.root}/silver/year=2026/month=03"
    }
    assert run_result["star"]["fact_rows"] == run_result["catalog"]["silver_rows"] == 3
    mtimes_before = get_file_mtimes(lake.root)
    assert list(run_cli(*march_args, "run")[1].values()) == [
        [],
        [],
        False,
        False,
        [],
        None,
        None,
    ]
    expected_rejection = {"status": "already_exists", "reloaded": False}
    assert run_cli(*march_args, "extract", "202603") == (1, expected_rejection)
    assert get_file_mtimes(lake.root) == mtimes_before

    output_path = str(tmp_path / "answer")
    assert (
        run_cli("sql", "SELECT * FROM vw_prices_enriched", "--output", output_path)[0]
        == 0
    )
    assert values(spark.read.parquet(output_path), "valor_centavos") == [111, 200, 300]
    model_dir = Path(run_cli(*march_args, "report-model")[1]["report_model"])
    assert {path.name for path in model_dir.iterdir()} == {
        "dates",
        "vehicles",
        "prices",
        "inflation",
    }
