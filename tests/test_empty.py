"""Queries over empty stored tables."""

import os
import tempfile

import pytest

from logsmith.plans import bundles, listing, reports

SCHEMAS = {
    "access_records": "record_id bigint, ip string, ts timestamp_ntz, method string, path string, protocol string, "
                      "status int, bytes_sent bigint, referer string, user_agent string, response_time double, "
                      "ingested_at timestamp",
    "error_records": "record_id bigint, ts timestamp_ntz, module string, level string, pid bigint, tid string, "
                     "error_code string, message string, source_file string, source_line int, client string, "
                     "ingested_at timestamp",
    "ftp_records": "record_id bigint, ts timestamp_ntz, username string, ip string, action string, file_path string, "
                   "details string, ingested_at timestamp",
    "transfer_records": "record_id bigint, ts timestamp_ntz, duration_s bigint, server string, remote_host string, "
                        "size_bytes bigint, file_path string, transfer_type string, special_action string, "
                        "direction string, username string, service string, auth_method string, auth_user string, "
                        "ingested_at timestamp",
}


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_counts_and_pages_on_empty_tables(spark, empty_root):
    assert {r.table_name: r.n for r in listing.table_counts(spark, empty_root).collect()} == {
        "access": 0, "error": 0, "ftp": 0, "transfer": 0}
    assert {r.pages for r in listing.page_info(spark, empty_root).collect()} == {1}
    assert [tuple(r) for r in listing.active_table(spark, empty_root).collect()] == [(None, 0)]
    assert listing.auto_report(spark, empty_root).count() == 0
    assert listing.page_access(spark, empty_root).count() == 0


def test_panels_on_empty_tables(spark, empty_root):
    assert [tuple(r) for r in reports.acc_total(spark, empty_root).collect()] == [(0,)]
    assert [tuple(r) for r in reports.xfer_volume(spark, empty_root).collect()] == [(None, None, None)]
    assert [tuple(r) for r in reports.ftp_logins(spark, empty_root).collect()] == [(0, 0)]
    assert [tuple(r) for r in reports.ftp_logins_v1(spark, empty_root).collect()] == [(None, None)]
    assert [tuple(r) for r in reports.acc_time_stats(spark, empty_root).collect()] == [(None, None, None)]
    assert reports.acc_methods(spark, empty_root).count() == 0
    assert reports.acc_top_paths(spark, empty_root).count() == 0
    rows = {(r.panel, r.label): r for r in bundles.report_bundle_xfer(spark, empty_root).collect()}
    assert rows[("xfer_total", None)].n == 0
    assert rows[("xfer_volume", "total_bytes")].value is None
    assert all(p in ("xfer_total", "xfer_volume", "xfer_duration") for p, _ in rows)
