"""Tests for releases, landing files and inflation responses. Malformed inputs are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from motorlake.errors import IntakeError, LakeError, SchemaError
from motorlake.lake.bronze import write_landing_files
from motorlake.operators.checkpoints import create_small_df
from motorlake.sources.inflation import monthly_rates, parse_responses, write_inflation
from motorlake.sources.landing import read_snapshot, build_file_inventory
from motorlake.sources.releases import (
    select_assets,
    find_missing_months,
    release_calendar,
    select_releases,
)
from motorlake.sources.revisions import find_revisions
from motorlake.sources.tables import RESPONSE_SCHEMA
from tests.builders import (
    make_bronze_df,
    files,
    price,
    release,
    make_releases_df,
    make_snapshots_df,
    values,
)


def make_responses_df(spark, *bodies):
    rows = (
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    )
    return create_small_df(spark, rows, RESPONSE_SCHEMA)


def write_source_file(df, path):
    """Write a single Parquet file with only the source columns, matching the publisher's format."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.drop("row_id").toArrow(), path, row_group_size=2)


def test_selects_highest_published_patch(spark):
    tags = [
        "v2026.01.10",
        "v2026.01.2",
        "v2026.02.1",
        "v2026.02.01",
        "v2026.03." + "9" * 30,
    ]
    releases = [
        release(i, tag) for i, tag in enumerate([*tags, "v2026.03.1", "latest"])
    ]
    selected_df = select_releases(
        make_releases_df(spark, [*releases, release(9, "v2026.01.11", draft=True)])
    )
    assert values(selected_df, "date_key", "release_id") == [
        (202601, 0),
        (202602, 3),
        (202603, 4),
    ]


def test_asset_selection_reports_each_outcome(spark):
    asset_lists = [
        ["other.parquet", "prices-latest.parquet"],
        ["All.PARQUET", "all-Merged.parquet"],
        ["a.parquet", "b.parquet"],
        ["prices.csv", None],
        None,
    ]
    releases_df = make_releases_df(
        spark, (release(i, None, assets) for i, assets in enumerate(asset_lists))
    )
    assert values(
        select_assets(releases_df), "release_id", "outcome", "asset_name"
    ) == [
        (0, "exact", "prices-latest.parquet"),
        (1, "only_candidate", "All.PARQUET"),
        (2, "ambiguous", None),
        (3, "no_candidate", None),
        (4, "no_assets", None),
    ]


@pytest.mark.parametrize(
    ("watermark", "blocking", "missing"),
    [(None, [], [202601]), (202511, [202512, 202602], [202601]), (202602, [], [])],
)
def test_watermark_determines_blocking_and_missing_months(
    spark, watermark, blocking, missing
):
    releases_df = make_releases_df(
        spark, [release(1, "v2026.01.0"), release(2, "v2026.03.0")]
    )
    landed_df = make_bronze_df(spark, [price(202603)])
    assert (
        values(release_calendar(releases_df, watermark).filter("blocking"), "date_key")
        == blocking
    )
    assert (
        values(find_missing_months(releases_df, watermark, landed_df), "date_key")
        == missing
    )


def test_revisions_compare_only_consecutive_snapshots(spark):
    rows = [price(code=1, centavos=i, release_id=i) for i in (1, 3)]
    rows += [price(code=2, centavos=i, release_id=i) for i in (1, 2)]
    revisions_df = find_revisions(make_snapshots_df(spark, rows))
    assert values(revisions_df, "codigo", "old_centavos", "new_centavos") == [
        ("000002-1", 1, 2)
    ]


def test_file_inventory_reports_each_status(spark):
    cases = {
        "prices_2026_01.parquet": ([202601], "ok"),
        "copy_of_prices_2026_01.parquet": ([202601], "ignored"),
        "prices_2026_02.parquet": ([202603], "misnamed"),
        "prices_2026_04.parquet": ([202604], "shared_month"),
        "prices_april.parquet": ([202604], "shared_month"),
        "prices_q3.parquet": ([202607, 202608], "bad_period"),
        "prices_2026_13.parquet": ([202613], "bad_period"),
    }
    rows = [price(month, file_name=name) for name in cases for month in cases[name][0]]
    status_by_file = dict(
        values(build_file_inventory(files(spark, rows)), "file_name", "status")
    )
    assert status_by_file == {name: status for name, (_, status) in cases.items()}


def test_assigns_missing_row_ids_sequentially_across_part_files(spark, tmp_path):
    for part, codes in enumerate([range(0, 5), range(5, 8)]):
        write_source_file(
            make_bronze_df(spark, [price(code=c) for c in codes]),
            tmp_path / f"{part}.parquet",
        )
    rows = values(read_snapshot(spark, str(tmp_path)), "row_id", "codigo")
    assert rows == [(i, f"{i:06d}-1") for i in range(8)]


def test_reads_standalone_files_with_type_drift_together(spark, lake):
    january_df = make_bronze_df(spark, [price(202601, code) for code in range(3)])
    february_df = make_bronze_df(spark, [price(202602)]).withColumns(
        {name: col(name).cast("long") for name in ("ano_modelo", "mes_referencia")}
    )
    write_source_file(january_df, f"{lake.landing.path}/prices_2026_01.parquet")
    write_source_file(february_df, f"{lake.landing.path}/prices_[feb] 2+.parquet")
    Path(lake.landing.path, "prices_2026_03.part").write_text("half a download")

    files_by_month = lake.landing.files_by_month()
    assert files_by_month == {
        202601: "prices_2026_01.parquet",
        202602: "prices_[feb] 2+.parquet",
    }
    landed_df = lake.landing.read(list(files_by_month.values()))
    assert values(landed_df, "mes_referencia", "row_id") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
    ]


def test_missing_column_and_empty_file_errors_include_file_name(spark, lake):
    write_source_file(
        make_bronze_df(spark, [price()]).drop("zero_km"),
        f"{lake.landing.path}/prices_a.parquet",
    )
    with pytest.raises(
        SchemaError, match="prices_a.parquet lacks required columns: zero_km"
    ):
        lake.landing.read(["prices_a.parquet"])
    write_source_file(
        make_bronze_df(spark, []), f"{lake.landing.path}/prices_b.parquet"
    )
    with pytest.raises(IntakeError, match="prices_b.parquet"):
        lake.landing.files_by_month()


def test_landing_write_prevents_path_traversal_and_overwrites(spark, lake):
    files_df = files(
        spark, [price(file_name="prices_/../../../out.parquet"), price(file_name="..")]
    )
    write_landing_files(lake, files_df)
    part_files = list(Path(lake.root).parent.rglob("part-*.parquet"))
    assert {path.parent.parent for path in part_files} == {Path(lake.landing.path)}
    assert lake.landing.files_by_month() == {202601: "prices_/../../../out.parquet"}
    with pytest.raises(LakeError):
        write_landing_files(lake, files_df)


def test_drops_invalid_inflation_records_and_keeps_valid_ones(spark):
    dates = ["31/02/2021", "2021-03-01", "1/3/2021", "31/12/2000", " 01/03/2021", None]
    rates = ["0,41", "NaN", " 0.41", "", ".5", "1e-2", True, {"a": 1}, None]
    records = [{"data": raw_date, "valor": "1"} for raw_date in dates] + [3, None, {}]
    records += [{"data": "15/03/2021", "valor": rate} for rate in [*rates, "-0.5"]]
    parsed_df = parse_responses(make_responses_df(spark, json.dumps(records)))
    assert parsed_df.collect() == [(0, 202103, date(2021, 3, 15), -0.005)]


def test_validates_unquoted_rates_by_their_raw_text(spark):
    raw_rates = ["0.0001", "1e-2", "12345678.5"]
    bodies = (f'[{{"data": "01/01/2020", "valor": {rate}}}]' for rate in raw_rates)
    assert values(
        parse_responses(make_responses_df(spark, *bodies)), "response_id"
    ) == [0, 2]


def test_accepts_only_well_formed_json_arrays(spark):
    record = '{"data": "01/01/2020", "valor": "1"}'
    bodies = [
        record,
        f"[{record}",
        f"[{record}]]",
        f"[{record}], []",
        f"[{record},]",
        "<p>",
        None,
    ]
    assert values(
        parse_responses(make_responses_df(spark, f" [{record}]\n", *bodies)),
        "response_id",
    ) == [0]


def test_rejects_string_encoded_records_and_forged_end_markers(spark):
    record = '{"data": "01/01/2020", "valor": "1", "note": "a \\" and a \\\\"}'
    bodies = [f"[{json.dumps(record)}, {record}]", f'[{record}], ["end"]] junk']
    assert values(
        parse_responses(make_responses_df(spark, *bodies)), "response_id"
    ) == [0]


def test_write_inflation_overwrites_existing_data(spark, tmp_path):
    for rates in (["9"], ["1", "2", "2"]):
        body = json.dumps([{"data": "01/01/2020", "valor": rate} for rate in rates])
        stored_df = write_inflation(make_responses_df(spark, body), str(tmp_path))
    assert stored_df.count() == 3
    assert monthly_rates(stored_df).collect() == [(202001, 0.02)]
