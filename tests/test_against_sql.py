"""Check every query that can be expressed in SQL against its reference SQL in DuckDB."""

import pytest

from motorlake.learning import queries as learning
from motorlake.learning import sql as learning_sql
from motorlake.naming import queries as naming
from motorlake.naming import sql as naming_sql
from motorlake.operators import joins
from motorlake.plans import queries as plans
from motorlake.plans import sql as plans_sql
from motorlake.profiling import queries as profiling
from motorlake.profiling import sql as profiling_sql
from motorlake.quality import queries as quality
from motorlake.quality import sql as quality_sql
from motorlake.reports import queries as reports
from motorlake.reports import sql as reports_sql
from motorlake.sources import queries as sources
from motorlake.sources import sql as sources_sql
from motorlake.star import queries as star
from motorlake.star import sql as star_sql
from motorlake.streaming import queries as streaming
from motorlake.streaming import sql as streaming_sql
from tests.awkward import generate_edge_case_tables, write_data_dir
from tests.support import force_shuffle_joins, assert_matches_sql, get_data_dir

REFERENCE_SQL = {
    plans.history_bootstrap: plans_sql.HISTORY_BOOTSTRAP,
    plans.incremental_run: plans_sql.INCREMENTAL_RUN,
    plans.routine_run_report: plans_sql.ROUTINE_RUN_REPORT,
    plans.patch_correction: plans_sql.PATCH_CORRECTION,
    plans.lake_reprocess: plans_sql.LAKE_REPROCESS,
    plans.star_append: plans_sql.STAR_APPEND,
    plans.release_catch_up: plans_sql.RELEASE_CATCH_UP,
    plans.snapshot_acceptance: plans_sql.SNAPSHOT_ACCEPTANCE,
    plans.history_silver_load: plans_sql.HISTORY_SILVER_LOAD,
    plans.monthly_silver_load: plans_sql.MONTHLY_SILVER_LOAD,
    plans.month_reprocess: plans_sql.MONTH_REPROCESS,
    plans.silver_inventory: plans_sql.SILVER_INVENTORY,
    plans.gold_build: plans_sql.GOLD_BUILD,
    plans.catalog_refresh: plans_sql.CATALOG_REFRESH,
    plans.vehicle_dimension_upsert: plans_sql.VEHICLE_DIMENSION_UPSERT,
    sources.release_selection: sources_sql.RELEASE_SELECTION,
    sources.release_asset_choice: sources_sql.RELEASE_ASSET_CHOICE,
    sources.release_gap_check: sources_sql.RELEASE_GAP_CHECK,
    sources.missing_months: sources_sql.MISSING_MONTHS,
    sources.bronze_file_inventory: sources_sql.BRONZE_FILE_INVENTORY,
    sources.snapshot_revisions: sources_sql.SNAPSHOT_REVISIONS,
    sources.source_positions: sources_sql.SOURCE_POSITIONS,
    sources.inflation_load: sources_sql.INFLATION_LOAD,
    quality.silver_rows: quality_sql.SILVER_ROWS,
    quality.quarantine_rows: quality_sql.QUARANTINE_ROWS,
    quality.duplicate_audit: quality_sql.DUPLICATE_AUDIT,
    quality.dq_report: quality_sql.DQ_REPORT,
    quality.dq_report_by_file: quality_sql.DQ_REPORT_BY_FILE,
    quality.price_text_audit: quality_sql.PRICE_TEXT_AUDIT,
    quality.fuel_mapping_audit: quality_sql.FUEL_MAPPING_AUDIT,
    quality.vehicle_type_monitor: quality_sql.VEHICLE_TYPE_MONITOR,
    quality.volume_anomalies: quality_sql.VOLUME_ANOMALIES,
    naming.brand_alias_groups: naming_sql.BRAND_ALIAS_GROUPS,
    naming.model_lineages: naming_sql.MODEL_LINEAGES,
    star.gold_dim_date: star_sql.GOLD_DIM_DATE,
    star.gold_dim_vehicle: star_sql.GOLD_DIM_VEHICLE,
    star.vehicle_label_history: star_sql.VEHICLE_LABEL_HISTORY,
    star.vehicle_key_remap: star_sql.VEHICLE_KEY_REMAP,
    star.star_integrity_audit: star_sql.STAR_INTEGRITY_AUDIT,
    star.star_overview: star_sql.STAR_OVERVIEW,
    star.star_preview: star_sql.STAR_PREVIEW,
    star.prices_enriched: star_sql.PRICES_ENRICHED,
    star.monthly_market_summary: star_sql.MONTHLY_MARKET_SUMMARY,
    star.latest_brand_summary: star_sql.LATEST_BRAND_SUMMARY,
    star.latest_fuel_mix: star_sql.LATEST_FUEL_MIX,
    star.vehicle_type_summary: star_sql.VEHICLE_TYPE_SUMMARY,
    star.top_brands_by_price: star_sql.TOP_BRANDS_BY_PRICE,
    star.summary_view_order: star_sql.SUMMARY_VIEW_ORDER,
    star.ad_hoc_catalog_sql: star_sql.AD_HOC_CATALOG_SQL,
    reports.market_overview_cards: reports_sql.MARKET_OVERVIEW_CARDS,
    reports.vehicle_type_mix: reports_sql.VEHICLE_TYPE_MIX,
    reports.fuel_mix_by_type: reports_sql.FUEL_MIX_BY_TYPE,
    reports.price_band_shares: reports_sql.PRICE_BAND_SHARES,
    reports.median_by_model_year: reports_sql.MEDIAN_BY_MODEL_YEAR,
    reports.top_brands_by_vehicles: reports_sql.TOP_BRANDS_BY_VEHICLES,
    reports.top_brand_price_ranges: reports_sql.TOP_BRAND_PRICE_RANGES,
    reports.brand_model_positioning: reports_sql.BRAND_MODEL_POSITIONING,
    reports.brand_model_fuel_table: reports_sql.BRAND_MODEL_FUEL_TABLE,
    reports.sliced_brand_positioning: reports_sql.SLICED_BRAND_POSITIONING,
    reports.price_heat_map: reports_sql.PRICE_HEAT_MAP,
    reports.price_decomposition: reports_sql.PRICE_DECOMPOSITION,
    reports.highest_price_drill_path: reports_sql.HIGHEST_PRICE_DRILL_PATH,
    reports.coverage_growth: reports_sql.COVERAGE_GROWTH,
    reports.type_composition_trend: reports_sql.TYPE_COMPOSITION_TREND,
    reports.catalogue_entries_exits: reports_sql.CATALOGUE_ENTRIES_EXITS,
    reports.median_price_trend: reports_sql.MEDIAN_PRICE_TREND,
    reports.period_end_drilldown: reports_sql.PERIOD_END_DRILLDOWN,
    reports.accumulated_inflation: reports_sql.ACCUMULATED_INFLATION,
    reports.real_median_prices: reports_sql.REAL_MEDIAN_PRICES,
    reports.matched_price_index: reports_sql.MATCHED_PRICE_INDEX,
    reports.price_jump_alerts: reports_sql.PRICE_JUMP_ALERTS,
    reports.sliced_market_evolution: reports_sql.SLICED_MARKET_EVOLUTION,
    reports.measures_on_demand: reports_sql.MEASURES_ON_DEMAND,
    reports.report_model_refresh: reports_sql.REPORT_MODEL_REFRESH,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.zero_km_crosstab: profiling_sql.ZERO_KM_CROSSTAB,
    profiling.monthly_volume: profiling_sql.MONTHLY_VOLUME,
    profiling.history_baselines: profiling_sql.HISTORY_BASELINES,
    profiling.code_format_profile: profiling_sql.CODE_FORMAT_PROFILE,
    profiling.grain_uniqueness_profile: profiling_sql.GRAIN_UNIQUENESS_PROFILE,
    profiling.grain_group_sizes: profiling_sql.GRAIN_GROUP_SIZES,
    profiling.collision_causes: profiling_sql.COLLISION_CAUSES,
    profiling.label_cardinality: profiling_sql.LABEL_CARDINALITY,
    profiling.brand_conflicts: profiling_sql.BRAND_CONFLICTS,
    profiling.model_name_conflicts: profiling_sql.MODEL_NAME_CONFLICTS,
    profiling.fuel_history: profiling_sql.FUEL_HISTORY,
    learning.depreciation_by_brand: learning_sql.DEPRECIATION_BY_BRAND,
    streaming.stream_silver_ingest: streaming_sql.STREAM_SILVER_INGEST,
    streaming.stream_distinct_rows: streaming_sql.STREAM_DISTINCT_ROWS,
    streaming.stream_latest_vehicle: streaming_sql.STREAM_LATEST_VEHICLE,
    streaming.stream_quality_counts: streaming_sql.STREAM_QUALITY_COUNTS,
    streaming.stream_collision_watch: streaming_sql.STREAM_COLLISION_WATCH,
    streaming.stream_market_totals: streaming_sql.STREAM_MARKET_TOTALS,
}
QUERIES = [
    pytest.param(query, sql, id=query.__name__) for query, sql in REFERENCE_SQL.items()
]
FIXED_SHAPE = (
    "accumulated_inflation",
    "code_format_profile",
    "collision_causes",
    "dq_report",
    "grain_uniqueness_profile",
    "history_baselines",
    "history_bootstrap",
    "label_cardinality",
    "null_profile",
    "star_integrity_audit",
    "star_overview",
    "zero_km_crosstab",
)


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    return write_data_dir(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    tables = {name: [] for name in generate_edge_case_tables(seed=1)}
    return write_data_dir(spark, tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_sample_data(spark, query, sql):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_cases_with_salted_shuffle_joins(
    spark, awkward_folder, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    with force_shuffle_joins(spark):
        assert_matches_sql(query(spark, awkward_folder), sql, awkward_folder)


@pytest.mark.parametrize(
    ("query", "sql"), [param for param in QUERIES if param.id in FIXED_SHAPE]
)
def test_fixed_shape_summaries_match_sql_on_empty_tables(
    spark, empty_folder, query, sql
):
    assert_matches_sql(query(spark, empty_folder), sql, empty_folder)
