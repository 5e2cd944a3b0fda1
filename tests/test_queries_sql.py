"""Every job with a SQL statement of what it returns is compared with DuckDB
running that SQL over the same raw tables, at sf0.01 and on the odd tables."""

import pytest

from reelgrid.plans import analytics, curation, publishing, quality, refresh, seasonal, steps, streams, teams
from tests.conftest import odd_dir
from tests.helpers import assert_same_rows

CASES = {
    "curated_movies": (curation.curated_movies_job, curation.CURATED_MOVIES_SQL),
    "curated_ratings": (curation.curated_ratings_job, curation.CURATED_RATINGS_SQL),
    "curated_tags": (curation.curated_tags_job, curation.CURATED_TAGS_SQL),
    "seasonal_summary": (seasonal.seasonal_summary_job, seasonal.SEASONAL_SUMMARY_SQL),
    "seasonal_picks": (seasonal.seasonal_picks_job, seasonal.SEASONAL_PICKS_SQL),
    "halloween_picks": (seasonal.halloween_picks_job, seasonal.HALLOWEEN_PICKS_SQL),
    "yearly_seasonal_summary": (seasonal.yearly_seasonal_summary_job, seasonal.YEARLY_SEASONAL_SUMMARY_SQL),
    "theme_month_picks": (seasonal.theme_month_picks_job, seasonal.THEME_MONTH_PICKS_SQL),
    "theme_catalog": (seasonal.theme_catalog_job, seasonal.THEME_CATALOG_SQL),
    "dq_null_counts": (quality.dq_null_counts_job, quality.DQ_NULL_COUNTS_SQL),
    "dq_primary_key": (quality.dq_primary_key_job, quality.DQ_PRIMARY_KEY_SQL),
    "dq_contract_report": (quality.dq_contract_report_job, quality.DQ_CONTRACT_REPORT_SQL),
    "duplicate_key_rows": (quality.duplicate_key_rows_job, quality.DUPLICATE_KEY_ROWS_SQL),
    "ratings_with_nulls": (quality.ratings_with_nulls_job, quality.RATINGS_WITH_NULLS_SQL),
    "user_activity": (analytics.user_activity_job, analytics.USER_ACTIVITY_SQL),
    "movie_rating_summary": (analytics.movie_rating_summary_job, analytics.MOVIE_RATING_SUMMARY_SQL),
    "movie_rating_histogram": (analytics.movie_rating_histogram_job, analytics.MOVIE_RATING_HISTOGRAM_SQL),
    "monthly_rating_activity": (analytics.monthly_rating_activity_job, analytics.MONTHLY_RATING_ACTIVITY_SQL),
    "release_year_summary": (analytics.release_year_summary_job, analytics.RELEASE_YEAR_SUMMARY_SQL),
    "genre_rating_summary": (analytics.genre_rating_summary_job, analytics.GENRE_RATING_SUMMARY_SQL),
    "top_movies_by_genre": (analytics.top_movies_by_genre_job, analytics.TOP_MOVIES_BY_GENRE_SQL),
    "most_rated_movies": (analytics.most_rated_movies_job, analytics.MOST_RATED_MOVIES_SQL),
    "movie_tag_profile": (analytics.movie_tag_profile_job, analytics.MOVIE_TAG_PROFILE_SQL),
    "tag_top_movies": (analytics.tag_top_movies_job, analytics.TAG_TOP_MOVIES_SQL),
    "tag_bucket_distribution": (analytics.tag_bucket_distribution_job, analytics.TAG_BUCKET_DISTRIBUTION_SQL),
    "december_share_by_bucket": (analytics.december_share_by_bucket_job, analytics.DECEMBER_SHARE_BY_BUCKET_SQL),
    "orphan_ratings": (analytics.orphan_ratings_job, analytics.ORPHAN_RATINGS_SQL),
    "orphan_genome_scores": (analytics.orphan_genome_scores_job, analytics.ORPHAN_GENOME_SCORES_SQL),
    "titles_without_year": (analytics.titles_without_year_job, analytics.TITLES_WITHOUT_YEAR_SQL),
    "duplicate_titles": (analytics.duplicate_titles_job, analytics.DUPLICATE_TITLES_SQL),
    "conflicting_ratings": (analytics.conflicting_ratings_job, analytics.CONFLICTING_RATINGS_SQL),
    "movie_version_conflicts": (analytics.movie_version_conflicts_job, analytics.MOVIE_VERSION_CONFLICTS_SQL),
    "genome_coverage": (analytics.genome_coverage_job, analytics.GENOME_COVERAGE_SQL),
    "seasonal_lift": (analytics.seasonal_lift_job, analytics.SEASONAL_LIFT_SQL),
    "user_seasonal_affinity": (analytics.user_seasonal_affinity_job, analytics.USER_SEASONAL_AFFINITY_SQL),
    "refresh_and_recommend": (refresh.refresh_and_recommend_job, seasonal.SEASONAL_PICKS_SQL),
    "refresh_fail_fast": (refresh.refresh_fail_fast_job, quality.DQ_CONTRACT_REPORT_SQL),
    "movies_preview": (publishing.movies_preview_job, publishing.MOVIES_PREVIEW_SQL),
    "owner_product_roundtrip": (publishing.owner_product_roundtrip_job, publishing.OWNER_PRODUCT_ROUNDTRIP_SQL),
    "publish_ratings_by_month": (publishing.publish_ratings_by_month_job, publishing.PUBLISH_RATINGS_BY_MONTH_SQL),
    "ratings_quarantine": (publishing.ratings_quarantine_job, publishing.RATINGS_QUARANTINE_SQL),
    "streaming_curated_ratings": (streams.streaming_curated_ratings_job, streams.STREAMING_CURATED_RATINGS_SQL),
    "streaming_seasonal_summary": (streams.streaming_seasonal_summary_job, streams.STREAMING_SEASONAL_SUMMARY_SQL),
    "streaming_dq_monitor": (streams.streaming_dq_monitor_job, streams.STREAMING_DQ_MONITOR_SQL),
    "incremental_seasonal_summary": (streams.incremental_seasonal_summary_job, streams.INCREMENTAL_SEASONAL_SUMMARY_SQL),
    "table_scan": (steps.table_scan_job, steps.TABLE_SCAN_SQL),
    "publish_overwrite": (steps.publish_overwrite_job, steps.PUBLISH_OVERWRITE_SQL),
    "derive_columns": (steps.derive_columns_job, steps.DERIVE_COLUMNS_SQL),
    "rename_column": (steps.rename_column_job, steps.RENAME_COLUMN_SQL),
    "tag_relevance_drift": (analytics.tag_relevance_drift_job, analytics.TAG_RELEVANCE_DRIFT_SQL),
    "also_liked_movies": (analytics.also_liked_movies_job, analytics.ALSO_LIKED_MOVIES_SQL),
    "ratings_with_history": (analytics.ratings_with_history_job, analytics.RATINGS_WITH_HISTORY_SQL),
    "cross_team_picks": (teams.cross_team_picks_job, seasonal.SEASONAL_PICKS_SQL),
    "drop_columns": (steps.drop_columns_job, steps.DROP_COLUMNS_SQL),
    "select_columns": (steps.select_columns_job, steps.SELECT_COLUMNS_SQL),
    "season_filter": (steps.season_filter_job, steps.SEASON_FILTER_SQL),
    "tag_relevance_filter": (steps.tag_relevance_filter_job, steps.TAG_RELEVANCE_FILTER_SQL),
    "null_filter": (steps.null_filter_job, steps.NULL_FILTER_SQL),
    "join_tag_names": (steps.join_tag_names_job, steps.JOIN_TAG_NAMES_SQL),
    "join_ratings_movies": (steps.join_ratings_movies_job, steps.JOIN_RATINGS_MOVIES_SQL),
    "join_summary_tags": (steps.join_summary_tags_job, steps.JOIN_SUMMARY_TAGS_SQL),
    "rating_summary": (steps.rating_summary_job, steps.RATING_SUMMARY_SQL),
    "min_support": (steps.min_support_job, steps.MIN_SUPPORT_SQL),
    "row_count": (steps.row_count_job, steps.ROW_COUNT_SQL),
    "sort_by_rating": (steps.sort_by_rating_job, steps.SORT_BY_RATING_SQL),
    "first_rows": (steps.first_rows_job, steps.FIRST_ROWS_SQL),
    "title_strip_qualifiers": (steps.title_strip_qualifiers_job, steps.TITLE_STRIP_QUALIFIERS_SQL),
    "title_year_text": (steps.title_year_text_job, steps.TITLE_YEAR_TEXT_SQL),
    "title_year": (steps.title_year_job, steps.TITLE_YEAR_SQL),
    "title_clean": (steps.title_clean_job, steps.TITLE_CLEAN_SQL),
    "to_event_time": (steps.to_event_time_job, steps.TO_EVENT_TIME_SQL),
    "calendar_parts": (steps.calendar_parts_job, steps.CALENDAR_PARTS_SQL),
    "relevance_bucket_index": (steps.relevance_bucket_index_job, steps.RELEVANCE_BUCKET_INDEX_SQL),
    "relevance_bucket_label": (steps.relevance_bucket_label_job, steps.RELEVANCE_BUCKET_LABEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(spark, sf001, duck_views, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001).collect(), duck_views(sf001).execute(sql).fetchall())


ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_tables(spark, duck_views, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    assert_same_rows(got, duck_views(folder).execute(sql).fetchall())


def test_sorted_results_are_ordered(spark, sf001):
    rows = seasonal.seasonal_summary_job(spark, sf001).collect()
    keys = [(-r["average_rating"], r["movieId"]) for r in rows]
    assert keys == sorted(keys)
    picks = seasonal.seasonal_picks_job(spark, sf001).collect()
    keys = [(-r["average_rating"], r["movieId"]) for r in picks]
    assert keys == sorted(keys) and len(picks) > 0
