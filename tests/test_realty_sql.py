"""Real-estate jobs and those on all tables against equivalent SQL, on the regular and the odd tables."""

import pytest

from marketlens.plans import database_map, realty, realty_trends
from tests.duckdb_check import assert_same

CASES = [
    (realty_trends.time_on_market_survival, realty_trends.MARKET_SURVIVAL_SQL),
    (realty_trends.ads_open_daily, realty_trends.OPEN_ADS_SQL),
    (realty_trends.realty_season_adjusted, realty_trends.SEASON_ADJUSTED_SQL),
    (database_map.spelling_variants, database_map.SPELLING_VARIANTS_SQL),
    (realty.realty_ads_ingest, realty.CLEAN_ADS_SQL),
    (realty.realty_segment_report, realty.SEGMENT_REPORT_SQL),
    (realty.realty_seasonal_peaks, realty.MONTHLY_SEASONALITY_SQL),
    (realty.realty_segment_peaks, realty.SEGMENT_PEAKS_SQL),
    (realty.realty_dashboard_mart, realty.REALTY_DASHBOARD_SQL),
    (realty.parameterised_sql_query, realty.SETTLEMENT_YEAR_REPORT_SQL),
    (realty.flat_validity_filter, realty.FLAT_VALIDITY_SQL),
    (realty.ceiling_height_fill, realty.CEILING_FILL_SQL),
    (realty.ad_price_outliers, realty.PRICE_OUTLIERS_SQL),
    (realty.price_bands, realty.PRICE_BANDS_SQL),
    (realty.flat_areas_long, realty.FLAT_AREAS_LONG_SQL),
    (realty.locality_summary, realty.LOCALITY_SUMMARY_SQL),
    (realty.monthly_ads_growth, realty.MONTHLY_ADS_GROWTH_SQL),
    (realty.time_on_market_bands, realty.TIME_ON_MARKET_SQL),
    (realty.price_per_sqm_top_localities, realty.TOP_LOCALITIES_SQL),
    (realty.flat_feature_correlations, realty.FEATURE_CORRELATIONS_SQL),
    (realty.price_per_sqm_histogram, realty.PRICE_HISTOGRAM_SQL),
    (realty.exposition_box_summary, realty.EXPOSITION_BOX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)
