"""Each job over the sf0.01 tables equals its DuckDB statement."""

from __future__ import annotations

import pytest

from quarry.plans import calls, charts, events, products, profile, reports, rollup, skew
from tests.compare import assert_same, duck

PAIRS = {
    "market_event_rejects": (events.run_market_event_rejects, events.MARKET_EVENT_REJECTS_SQL),
    "ingest_market_events": (events.run_ingest_market_events, events.PARSED_MARKET_EVENTS_SQL),
    "deduplicate_market_events": (events.run_deduplicate_market_events, events.DISTINCT_MARKET_EVENTS_SQL),
    "event_types_daily": (rollup.run_event_types_daily, rollup.EVENT_TYPES_DAILY_SQL),
    "top_categories": (reports.run_top_categories, reports.TOP_CATEGORIES_SQL),
    "top_viewed_categories": (reports.run_top_viewed_categories, reports.TOP_VIEWED_CATEGORIES_SQL),
    "price_histogram": (reports.run_price_histogram, reports.PRICE_HISTOGRAM_SQL),
    "price_histogram_views": (reports.run_price_histogram_views, reports.PRICE_HISTOGRAM_VIEWS_SQL),
    "brand_split": (reports.run_brand_split, reports.BRAND_SPLIT_SQL),
    "purchase_brand_split": (reports.run_purchase_brand_split, reports.PURCHASE_BRAND_SPLIT_SQL),
    "purchase_hour_profile": (reports.run_purchase_hour_profile, reports.PURCHASE_HOUR_PROFILE_SQL),
    "top_viewed_brands_per_category": (reports.run_top_viewed_brands_per_category,
                                       reports.TOP_VIEWED_BRANDS_PER_CATEGORY_SQL),
    "hourly_sales": (reports.run_hourly_sales, reports.HOURLY_SALES_SQL),
    "hourly_purchases": (reports.run_hourly_purchases, reports.HOURLY_PURCHASES_SQL),
    "hour_of_day_profile": (reports.run_hour_of_day_profile, reports.HOUR_OF_DAY_PROFILE_SQL),
    "category_levels": (reports.run_category_levels, reports.CATEGORY_LEVELS_SQL),
    "top_brands_per_category": (reports.run_top_brands_per_category, reports.TOP_BRANDS_PER_CATEGORY_SQL),
    "category_funnel": (reports.run_category_funnel, reports.CATEGORY_FUNNEL_SQL),
    "top_products_per_day": (reports.run_top_products_per_day, reports.TOP_PRODUCTS_PER_DAY_SQL),
    "daily_brand_revenue": (reports.run_daily_brand_revenue, reports.DAILY_BRAND_REVENUE_SQL),
    "session_summary": (reports.run_session_summary, reports.SESSION_SUMMARY_SQL),
    "key_value_sums": (reports.run_key_value_sums, reports.KEY_VALUE_SUMS_SQL),
    "category_hierarchy_conflicts": (reports.run_category_hierarchy_conflicts, reports.CATEGORY_HIERARCHY_CONFLICTS_SQL),
    "user_retention_cohorts": (reports.run_user_retention_cohorts, reports.USER_RETENTION_COHORTS_SQL),
    "also_viewed_products": (products.run_also_viewed_products, products.ALSO_VIEWED_PRODUCTS_SQL),
    "product_price_history": (products.run_product_price_history, products.PRODUCT_PRICE_HISTORY_SQL),
    "call_delivery_audit": (calls.run_call_delivery_audit, calls.CALL_DELIVERY_AUDIT_SQL),
    "city_event_counts": (skew.run_city_event_counts, skew.CITY_EVENT_COUNTS_SQL),
    "city_event_counts_rebalanced": (skew.run_city_event_counts_rebalanced, skew.CITY_EVENT_COUNTS_SQL),
    "city_event_counts_salted": (skew.run_city_event_counts_salted, skew.CITY_EVENT_COUNTS_SQL),
    "city_daily_counts": (skew.run_city_daily_counts, skew.CITY_DAILY_COUNTS_SQL),
    "skewed_key_join": (skew.run_skewed_key_join, skew.SKEWED_KEY_JOIN_SQL),
    "read_region_drops": (calls.run_read_region_drops, calls.READ_REGION_DROPS_SQL),
    "call_line_rejects": (calls.run_call_line_rejects, calls.CALL_LINE_REJECTS_SQL),
    "region_user_counts": (calls.run_region_user_counts, calls.REGION_USER_COUNTS_SQL),
    "write_region_count_files": (calls.run_write_region_count_files, calls.REGION_USER_COUNTS_SQL),
    "user_call_time_totals": (calls.run_user_call_time_totals, calls.USER_CALL_TIME_TOTALS_SQL),
    "user_field_counts": (calls.run_user_field_counts, calls.USER_FIELD_COUNTS_SQL),
    "call_time_summary": (calls.run_call_time_summary, calls.CALL_TIME_SUMMARY_SQL),
    "region_daily_totals": (calls.run_region_daily_totals, calls.REGION_DAILY_TOTALS_SQL),
    "drop_file_sizes": (calls.run_drop_file_sizes, calls.DROP_FILE_SIZES_SQL),
    "regions_with_data": (calls.run_regions_with_data, calls.REGIONS_WITH_DATA_SQL),
    "late_drop_files": (calls.run_late_drop_files, calls.LATE_DROP_FILES_SQL),
    "prepare_tracks": (charts.run_prepare_tracks, charts.PREPARED_TRACKS_SQL),
    "track_artists": (charts.run_track_artists, charts.TRACK_ARTISTS_SQL),
    "yearly_chart": (charts.run_yearly_chart, charts.YEARLY_CHART_SQL),
    "artist_chart_entries": (charts.run_artist_chart_entries, charts.ARTIST_CHART_ENTRIES_SQL),
    "artist_chart_entries_with_ties": (charts.run_artist_chart_entries_with_ties,
                                       charts.ARTIST_CHART_ENTRIES_WITH_TIES_SQL),
    "artist_chart_years": (charts.run_artist_chart_years, charts.ARTIST_CHART_YEARS_SQL),
    "artist_longest_streak": (charts.run_artist_longest_streak, charts.ARTIST_LONGEST_STREAK_SQL),
    "artist_longest_streak_array": (charts.run_artist_longest_streak_array, charts.ARTIST_LONGEST_STREAK_SQL),
    "artist_longest_streak_lag": (charts.run_artist_longest_streak_lag, charts.ARTIST_LONGEST_STREAK_SQL),
    "artist_chart_runs": (charts.run_artist_chart_runs, charts.ARTIST_CHART_RUNS_SQL),
    "artist_year_gaps": (charts.run_artist_year_gaps, charts.ARTIST_YEAR_GAPS_SQL),
    "artist_chart_year_lists": (charts.run_artist_chart_year_lists, charts.ARTIST_CHART_YEAR_LISTS_SQL),
    "yearly_feature_means": (charts.run_yearly_feature_means, charts.YEARLY_FEATURE_MEANS_SQL),
    "track_features_long": (charts.run_track_features_long, charts.TRACK_FEATURES_LONG_SQL),
    "yearly_track_stats": (charts.run_yearly_track_stats, charts.YEARLY_TRACK_STATS_SQL),
    "word_count": (profile.run_word_count, profile.WORD_COUNT_SQL),
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, sf01, con, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, sf01), con, sql)
