"""Queries compared with independent DuckDB statements at sf0.01."""

import pytest

from logsmith.plans import activity, alerts, browse, bundles, export, ingest, listing, overlap, parsing, search
from logsmith.streaming import ingest as stream_ingest
from tests.oracle import check, connect

CASES = [
    (alerts.alert_http, alerts.ALERT_HTTP_SQL),
    (alerts.alert_error_all, alerts.ALERT_ERROR_ALL_SQL),
    (alerts.alert_ftp_v1, alerts.ALERT_FTP_V1_SQL),
    (alerts.alert_xfer, alerts.ALERT_XFER_SQL),
    (alerts.alert_ftp, alerts.ALERT_FTP_SQL),
    (alerts.alert_error, alerts.ALERT_ERROR_SQL),
    (alerts.alert_feed, alerts.ALERT_FEED_SQL),
    (alerts.alert_severity, alerts.ALERT_SEVERITY_SQL),
    (browse.text_access, browse.TEXT_ACCESS_SQL),
    (browse.text_error, browse.TEXT_ERROR_SQL),
    (browse.text_ftp, browse.TEXT_FTP_SQL),
    (browse.text_xfer, browse.TEXT_XFER_SQL),
    (browse.win_day, browse.WIN_DAY_SQL),
    (browse.win_week, browse.WIN_WEEK_SQL),
    (browse.win_month_report, browse.WIN_MONTH_REPORT_SQL),
    (browse.win_month_alert, browse.WIN_MONTH_ALERT_SQL),
    (browse.win_range, browse.WIN_RANGE_SQL),
    (browse.win_all, browse.WIN_ALL_SQL),
    (browse.fmt_ts, browse.FMT_TS_SQL),
    (browse.status_classes, browse.STATUS_CLASS_SQL),
    (browse.xfer_direction_label, browse.XFER_DIRECTION_LABEL_SQL),
    (browse.fmt_size, browse.FMT_SIZE_SQL),
    (search.search_basic, search.SEARCH_BASIC_SQL),
    (search.search_bool, search.SEARCH_BOOL_SQL),
    (search.search_dates, search.SEARCH_DATES_SQL),
    (search.search_field, search.SEARCH_FIELD_SQL),
    (listing.page_access, listing.PAGE_ACCESS_SQL),
    (listing.page_error, listing.PAGE_ERROR_SQL),
    (listing.page_ftp, listing.PAGE_FTP_SQL),
    (listing.page_xfer, listing.PAGE_XFER_SQL),
    (listing.table_counts, listing.TABLE_COUNTS_SQL),
    (listing.page_info, listing.PAGE_INFO_SQL),
    (listing.active_table, listing.ACTIVE_TABLE_SQL),
    (listing.json_page, listing.JSON_PAGE_SQL),
    (export.export_access, export.EXPORT_ACCESS_SQL),
    (export.export_error, export.EXPORT_ERROR_SQL),
    (export.export_ftp, export.EXPORT_FTP_SQL),
    (export.export_xfer, export.EXPORT_XFER_SQL),
    (export.panel_share, export.PANEL_SHARE_SQL),
    (export.export_panels, bundles.EXPORT_PANELS_SQL),
    (bundles.report_bundle_access, bundles.REPORT_BUNDLE_ACCESS_SQL),
    (bundles.report_bundle_error, bundles.REPORT_BUNDLE_ERROR_SQL),
    (bundles.report_bundle_ftp, bundles.REPORT_BUNDLE_FTP_SQL),
    (bundles.report_bundle_xfer, bundles.REPORT_BUNDLE_XFER_SQL),
    (ingest.admit_files, ingest.ADMIT_FILES_SQL),
    (ingest.detect_by_name, ingest.DETECT_BY_NAME_SQL),
    (parsing.scan_lines, parsing.SCAN_LINES_SQL),
    (parsing.ftp_action, parsing.FTP_ACTION_SQL),
    (parsing.ftp_sessionize, parsing.FTP_SESSIONIZE_SQL),
    (parsing.parse_access, parsing.PARSE_ACCESS_SQL),
    (parsing.parse_access_fallback, parsing.PARSE_ACCESS_FALLBACK_SQL),
    (parsing.ts_access, parsing.TS_ACCESS_SQL),
    (parsing.error_code, parsing.ERROR_CODE_SQL),
    (parsing.error_client, parsing.ERROR_CLIENT_SQL),
    (parsing.error_file_line, parsing.ERROR_FILE_LINE_SQL),
    (parsing.ts_error, parsing.TS_ERROR_SQL),
    (parsing.ts_ftp, parsing.TS_FTP_SQL),
    (search.search_highlight, search.SEARCH_HIGHLIGHT_SQL),
    (parsing.parse_xfer, parsing.PARSE_XFER_SQL),
    (parsing.parse_xfer_alt, parsing.PARSE_XFER_ALT_SQL),
    (parsing.parse_xfer_tokens, parsing.PARSE_XFER_TOKENS_SQL),
    (parsing.parse_error, parsing.PARSE_ERROR_SQL),
    (parsing.parse_error_fallback, parsing.PARSE_ERROR_FALLBACK_SQL),
    (parsing.parse_ftp, parsing.PARSE_FTP_SQL),
    (parsing.ftp_file, parsing.FTP_FILE_SQL),
    (parsing.ftp_details, parsing.FTP_DETAILS_SQL),
    (ingest.detect_score, ingest.DETECT_SCORE_SQL),
    (listing.auto_report, listing.AUTO_REPORT_ACCESS_SQL),
    (ingest.detect_format, ingest.DETECT_FORMAT_SQL),
    (ingest.parse_preview, ingest.PARSE_PREVIEW_SQL),
    (ingest.ingest_logs, ingest.INGEST_LOGS_SQL),
    (activity.explain_failures, activity.EXPLAIN_FAILURES_SQL),
    (activity.web_visits, activity.WEB_VISITS_SQL),
    (activity.client_activity, activity.CLIENT_ACTIVITY_SQL),
    (activity.ftp_sessions, activity.FTP_SESSIONS_SQL),
    (overlap.upload_overlap, overlap.UPLOAD_OVERLAP_SQL),
    (stream_ingest.ingest_stream, ingest.INGEST_LOGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    check(query(spark, sf001), connect(sf001), sql)


ODD = [c for c in CASES if c[0].__name__ in {
    "alert_http", "alert_feed", "text_access", "win_day", "page_access", "table_counts", "panel_share",
    "report_bundle_access", "report_bundle_ftp", "scan_lines", "ftp_sessionize", "admit_files",
    "parse_access", "ts_access", "error_client", "ts_error", "ts_ftp", "parse_xfer", "parse_error", "parse_ftp",
    "explain_failures", "web_visits", "client_activity", "ftp_sessions", "upload_overlap",
    "detect_format", "detect_score", "fmt_size", "json_page"}]


@pytest.mark.parametrize("query,sql", ODD, ids=[q.__name__ for q, _ in ODD])
def test_query_on_odd_rows(spark, query, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    check(query(spark, odd), connect(odd), sql)
