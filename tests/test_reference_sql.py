"""Each query against its DuckDB reference SQL over the same input tables."""

import pytest

from starload.jobs import loading, playback, reports, resolved, star, suggestions
from tests.conftest import bag, duck

CASES = {
    "scan_log_records": (loading.scan_log_records, loading.SCAN_LOG_RECORDS_SQL),
    "scan_song_documents": (loading.scan_song_documents, loading.SCAN_SONG_DOCUMENTS_SQL),
    "late_log_records": (loading.late_log_records, loading.LATE_LOG_RECORDS_SQL),
    "scan_table": (loading.scan_table, loading.SCAN_TABLE_SQL),
    "copy_table": (loading.copy_table, loading.COPY_TABLE_SQL),
    "clear_table": (loading.clear_table, loading.CLEAR_TABLE_SQL),
    "append_rows": (loading.append_rows, loading.APPEND_ROWS_SQL),
    "write_replicated": (loading.write_replicated, loading.WRITE_REPLICATED_SQL),
    "write_colocated": (loading.write_colocated, loading.WRITE_COLOCATED_SQL),
    "build_users": (star.build_users, star.BUILD_USERS_SQL),
    "build_songs": (star.build_songs, star.BUILD_SONGS_SQL),
    "build_artists": (star.build_artists, star.BUILD_ARTISTS_SQL),
    "build_times": (star.build_times, star.BUILD_TIMES_SQL),
    "match_songs": (star.match_songs, star.MATCH_SONGS_SQL),
    "load_star": (loading.load_star, loading.LOAD_STAR_SQL),
    "run_etl": (loading.run_etl, loading.RUN_ETL_SQL),
    "rerun_etl": (loading.rerun_etl, loading.RERUN_ETL_SQL),
    "row_counts": (loading.row_counts, loading.ROW_COUNTS_SQL),
    "load_summary": (loading.load_summary, loading.LOAD_SUMMARY_SQL),
    "enforce_not_null": (loading.enforce_not_null, loading.ENFORCE_NOT_NULL_SQL),
    "enforce_widths": (loading.enforce_widths, loading.ENFORCE_WIDTHS_SQL),
    "audit_primary_keys": (loading.audit_primary_keys, loading.AUDIT_PRIMARY_KEYS_SQL),
    "audit_foreign_keys": (loading.audit_foreign_keys, loading.AUDIT_FOREIGN_KEYS_SQL),
    "page_counts": (reports.page_counts, reports.PAGE_COUNTS_SQL),
    "daily_active_users": (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    "new_listeners_by_day": (reports.new_listeners_by_day, reports.NEW_LISTENERS_BY_DAY_SQL),
    "error_events_by_day": (reports.error_events_by_day, reports.ERROR_EVENTS_BY_DAY_SQL),
    "session_summary": (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    "listening_time_by_user": (reports.listening_time_by_user, reports.LISTENING_TIME_BY_USER_SQL),
    "session_gaps": (reports.session_gaps, reports.SESSION_GAPS_SQL),
    "weekly_retention": (reports.weekly_retention, reports.WEEKLY_RETENTION_SQL),
    "cancellations": (reports.cancellations, reports.CANCELLATIONS_SQL),
    "user_level_history": (reports.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    "upgrades_by_day": (reports.upgrades_by_day, reports.UPGRADES_BY_DAY_SQL),
    "upsert_users": (reports.upsert_users, reports.UPSERT_USERS_SQL),
    "artist_identity_groups": (reports.artist_identity_groups, reports.ARTIST_IDENTITY_GROUPS_SQL),
    "artist_dimension_resolved": (resolved.artist_dimension_resolved, resolved.ARTIST_DIMENSION_RESOLVED_SQL),
    "artist_payouts": (playback.artist_payouts, playback.ARTIST_PAYOUTS_SQL),
    "peak_concurrent_plays": (playback.peak_concurrent_plays, playback.PEAK_CONCURRENT_PLAYS_SQL),
    "song_skips": (playback.song_skips, playback.SONG_SKIPS_SQL),
    "profile_deliveries": (loading.profile_deliveries, loading.PROFILE_DELIVERIES_SQL),
    "related_songs": (suggestions.related_songs, suggestions.RELATED_SONGS_SQL),
    "top_songs": (reports.top_songs, reports.TOP_SONGS_SQL),
    "top_artists": (reports.top_artists, reports.TOP_ARTISTS_SQL),
    "artist_reach": (reports.artist_reach, reports.ARTIST_REACH_SQL),
    "plays_by_hour": (reports.plays_by_hour, reports.PLAYS_BY_HOUR_SQL),
    "plays_by_weekday_level": (reports.plays_by_weekday_level, reports.PLAYS_BY_WEEKDAY_LEVEL_SQL),
    "daily_plays": (reports.daily_plays, reports.DAILY_PLAYS_SQL),
    "user_play_stats": (reports.user_play_stats, reports.USER_PLAY_STATS_SQL),
    "plays_by_location": (reports.plays_by_location, reports.PLAYS_BY_LOCATION_SQL),
    "repeat_listens": (reports.repeat_listens, reports.REPEAT_LISTENS_SQL),
    "songs_never_played": (reports.songs_never_played, reports.SONGS_NEVER_PLAYED_SQL),
    "unmatched_plays": (reports.unmatched_plays, reports.UNMATCHED_PLAYS_SQL),
    "match_rate_by_day": (reports.match_rate_by_day, reports.MATCH_RATE_BY_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = bag(job(spark, sf001).collect())
    want = bag(duck(sf001).execute(sql).fetchall())
    assert got == want, f"{name}: only in Spark {list((got - want).items())[:3]}, only in SQL {list((want - got).items())[:3]}"
