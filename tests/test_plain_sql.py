"""Each job equals its plain SQL statement run by DuckDB over the same tables."""

import pytest

from compare import assert_same
from zonestats.plans import analysis, comparisons, core, maps, matching, reports
from zonestats.plans import plain_sql as sql

CASES = [
    (core.study_zone_list_ingest, sql.LISTED_ZIPS_SQL),
    (core.zone_geocode_cells, sql.GEOCODE_CELLS_SQL),
    (core.observations_ingest, sql.CLEAN_OBSERVATIONS_SQL),
    (core.observation_zone_assignment, sql.ZONE_ASSIGNMENT_SQL),
    (core.observation_bundle_attach, sql.BUNDLE_ATTACH_SQL),
    (core.bundle_unit_mean_price, sql.UNIT_MEAN_PRICE_SQL),
    (core.observation_price_index, sql.PRICE_INDEX_SQL),
    (core.zone_bundle_price_level, sql.ZONE_PRICE_LEVEL_SQL),
    (core.zone_weighted_income, sql.WEIGHTED_INCOME_SQL),
    (core.zone_income_per_return, sql.INCOME_PER_RETURN_SQL),
    (core.price_income_panel, sql.PANEL_SQL),
    (core.bundle_income_correlation, sql.BUNDLE_CORRELATION_SQL),
    (core.income_price_pairs, sql.INCOME_PRICE_PAIRS_SQL),
    (reports.late_observation_report, sql.LATE_OBSERVATION_REPORT_SQL),
    (reports.top_products_by_observations, sql.TOP_PRODUCTS_SQL),
    (reports.cell_collision_report, sql.CELL_COLLISIONS_SQL),
    (reports.taxonomy_conflicts, sql.TAXONOMY_CONFLICTS_SQL),
    (reports.income_zone_quality, sql.INCOME_ZONE_QUALITY_SQL),
    (reports.zone_income_brackets, sql.INCOME_BRACKETS_SQL),
    (reports.bundle_unit_price_stats, sql.UNIT_PRICE_STATS_SQL),
    (reports.zone_bundle_price_dispersion, sql.PRICE_DISPERSION_SQL),
    (reports.zone_product_price, sql.ZONE_PRODUCT_PRICE_SQL),
    (reports.coordinate_precision_profile, sql.PRECISION_PROFILE_SQL),
    (reports.price_outlier_report, sql.PRICE_OUTLIERS_SQL),
    (reports.observation_outcome_counts, sql.OUTCOME_COUNTS_SQL),
    (reports.observation_quarantine, sql.QUARANTINE_SQL),
    (reports.duplicate_observation_report, sql.DUPLICATES_SQL),
    (reports.zone_coverage_report, sql.ZONE_COVERAGE_SQL),
    (maps.zone_values_ingest, sql.ZONE_VALUES_SQL),
    (analysis.bundle_scatter_points, sql.SCATTER_POINTS_SQL),
    (analysis.bundle_sign_tally, sql.SIGN_TALLY_SQL),
    (analysis.overall_price_income_correlation, sql.OVERALL_CORRELATION_SQL),
    (analysis.income_quintile_price_level, sql.INCOME_QUINTILES_SQL),
    (analysis.bundle_correlation_interval, sql.CORRELATION_INTERVAL_SQL),
    (analysis.bundle_spearman_correlation, sql.SPEARMAN_SQL),
    (analysis.bundle_income_regression, sql.REGRESSION_SQL),
    (analysis.bundle_correlation_per_return_income, sql.PER_RETURN_CORRELATION_SQL),
    (analysis.monthly_zone_price_level, sql.MONTHLY_ZONE_LEVEL_SQL),
    (analysis.monthly_bundle_correlation, sql.MONTHLY_CORRELATION_SQL),
    (analysis.distinct_bundles, sql.DISTINCT_BUNDLES_SQL),
    (analysis.deduplicated_bundle_correlation, sql.DEDUPLICATED_CORRELATION_SQL),
    (maps.boundary_polygons_ingest, sql.BOUNDARY_POLYGONS_SQL),
    (maps.polygon_shape_summary, sql.POLYGON_SHAPES_SQL),
    (maps.zone_value_choropleth, sql.ZONE_VALUE_CHOROPLETH_SQL),
    (maps.zone_income_choropleth, sql.ZONE_INCOME_CHOROPLETH_SQL),
    (maps.bundle_price_choropleth, sql.BUNDLE_PRICE_CHOROPLETH_SQL),
    (maps.polygon_zone_assignment, sql.POLYGON_ZONE_ASSIGNMENT_SQL),
    (maps.polygon_vs_cell_agreement, sql.POLYGON_VS_CELL_SQL),
    (maps.polygon_bundle_correlation, sql.POLYGON_BUNDLE_CORRELATION_SQL),
    (analysis.panel_grouped_by_bundle, sql.PANEL_BY_BUNDLE_SQL),
    (analysis.bundle_zone_value_export, sql.ZONE_VALUE_EXPORT_SQL),
    (analysis.zone_price_trend, sql.ZONE_PRICE_TREND_SQL),
    (analysis.bundle_weighted_correlation, sql.WEIGHTED_CORRELATION_SQL),
    (reports.store_price_level, sql.STORE_PRICE_LEVEL_SQL),
    (reports.approx_top_products, sql.HEAVY_HITTERS_SQL),
    (analysis.bundle_correlation_by_community, sql.COMMUNITY_CORRELATION_SQL),
    (comparisons.zone_price_level_by_store_type, sql.STORE_TYPE_LEVEL_SQL),
    (comparisons.bundle_price_inflation, sql.PRICE_INFLATION_SQL),
    (comparisons.like_product_income_elasticity, sql.INCOME_ELASTICITY_SQL),
    (comparisons.bundle_price_spatial_autocorrelation, sql.SPATIAL_AUTOCORRELATION_SQL),
    (matching.unlisted_product_match, matching.UNLISTED_PRODUCT_SQL),
    (maps.study_map_export, sql.STUDY_MAP_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, statement):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, statement)
