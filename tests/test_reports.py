import pytest

from logsmith.plans import reports as R
from tests.oracle import check, connect

CASES = [
    (R.acc_total, R.ACC_TOTAL_SQL), (R.acc_by_day, R.ACC_BY_DAY_SQL),
    (R.acc_top_paths, R.ACC_TOP_PATHS_SQL), (R.acc_methods, R.ACC_METHODS_SQL),
    (R.acc_status, R.ACC_STATUS_SQL), (R.acc_top_referers, R.ACC_TOP_REFERERS_SQL),
    (R.acc_top_agents, R.ACC_TOP_AGENTS_SQL), (R.acc_sizes, R.ACC_SIZES_SQL),
    (R.acc_top_ips, R.ACC_TOP_IPS_SQL), (R.acc_time_stats, R.ACC_TIME_STATS_SQL),
    (R.err_total, R.ERR_TOTAL_SQL), (R.err_levels, R.ERR_LEVELS_SQL),
    (R.err_by_day, R.ERR_BY_DAY_SQL), (R.err_top_messages, R.ERR_TOP_MESSAGES_SQL),
    (R.err_top_files, R.ERR_TOP_FILES_SQL), (R.err_top_clients, R.ERR_TOP_CLIENTS_SQL),
    (R.ftp_total, R.FTP_TOTAL_SQL), (R.ftp_actions, R.FTP_ACTIONS_SQL),
    (R.ftp_by_day, R.FTP_BY_DAY_SQL), (R.ftp_logins, R.FTP_LOGINS_SQL),
    (R.ftp_logins_v1, R.FTP_LOGINS_V1_SQL), (R.ftp_top_users, R.FTP_TOP_USERS_SQL),
    (R.ftp_top_ips, R.FTP_TOP_IPS_SQL), (R.ftp_top_files, R.FTP_TOP_FILES_SQL),
    (R.xfer_total, R.XFER_TOTAL_SQL), (R.xfer_directions, R.XFER_DIRECTIONS_SQL),
    (R.xfer_by_day, R.XFER_BY_DAY_SQL), (R.xfer_services, R.XFER_SERVICES_SQL),
    (R.xfer_auth, R.XFER_AUTH_SQL), (R.xfer_top_users, R.XFER_TOP_USERS_SQL),
    (R.xfer_top_hosts, R.XFER_TOP_HOSTS_SQL), (R.xfer_sizes, R.XFER_SIZES_SQL),
    (R.xfer_volume, R.XFER_VOLUME_SQL), (R.xfer_duration, R.XFER_DURATION_SQL),
    (R.hist_access, R.HIST_ACCESS_SQL), (R.hist_error, R.HIST_ERROR_SQL),
    (R.hist_ftp, R.HIST_FTP_SQL), (R.hist_xfer, R.HIST_XFER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_panel_matches_sql(spark, sf001, query, sql):
    check(query(spark, sf001), connect(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES[:12], ids=[q.__name__ for q, _ in CASES[:12]])
def test_panel_on_odd_rows(spark, query, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    check(query(spark, odd), connect(odd), sql)
