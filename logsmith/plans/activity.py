"""What clients did over time: errors behind failed requests, visits, activity per address, FTP connections.

All of these follow one client's rows in time order, and one client may hold
a large part of all rows.  So time (or a log file) is cut into blocks, rows
are put in order inside a block only, and blocks hand each other a few values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsmith.functions.text import evaluate_once
from logsmith.operators import vsftpd as V
from logsmith.operators.lines import BLOCK_BYTES, blocked
from logsmith.plans.parsing import FTP_ACTION_SQL, TS_FTP_SQL, _clean_lines_sql, raw_clean_lines
from logsmith.sources.tables import records

BLOCK_SECONDS = 600
VISIT_GAP = 30 * 60 * 1_000_000  # microseconds
VISIT_BLOCK_SECONDS = 3600

PID = r"\[pid ([0-9]+)\]"
SESSION_USER = r"\[pid [0-9]+\] \[([^\]]+)\]"
TRANSFERRED = r"(?s).*, ([0-9]+) bytes"


def micros(ts: str) -> Column:
    """Microseconds since 1970 of a time without zone."""
    return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', {ts})")


def time_block(ts: str, seconds: int) -> Column:
    return F.floor(micros(ts) / F.lit(seconds * 1_000_000))


def next_event(rows: DataFrame, events: DataFrame, seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Adds ``event`` to ``rows``: the first of ``events`` of the same ``who`` at or after each row's ``ts``, or null.

    ``events`` has ``who``, ``ts`` and a struct ``event`` whose first fields
    order events of one time.  ``who`` and ``ts`` must not be null.
    """
    block = time_block("ts", seconds).alias("block")
    rows, events = rows.select("*", block), events.select("who", "ts", "event", block)
    line = rows.select("*", F.lit(None).cast(events.schema["event"].dataType).alias("event")).unionByName(events, allowMissingColumns=True)
    # Later rows come first, and events before the rows of their time: what was seen last is the next event.
    backwards = Window.partitionBy("who", "block").orderBy(F.desc("ts"), F.col("event").isNull(), F.desc("event"))
    inside = line.withColumn("is_row", F.col("event").isNull()).withColumn("event", F.last("event", ignorenulls=True).over(backwards)).filter("is_row").drop("is_row")

    in_order = Window.partitionBy("who", "block").orderBy("ts", "event")
    first = events.withColumn("place", F.row_number().over(in_order)).filter("place = 1").select("who", "block", "event")
    asked = rows.select("who", "block").distinct().withColumn("event", F.lit(None).cast(events.schema["event"].dataType))
    later = Window.partitionBy("who").orderBy(F.desc("block")).rangeBetween(Window.unboundedPreceding, -1)
    ahead = first.unionByName(asked).withColumn("ahead", F.last("event", ignorenulls=True).over(later)).filter("event is null and ahead is not null")
    joined = inside.join(ahead.select("who", "block", "ahead"), ["who", "block"], "left")
    return joined.withColumn("event", F.coalesce("event", "ahead")).drop("block", "ahead")


def explain_failures(spark: SparkSession, root: str, seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Every failed web request with the first server error logged for its client from that moment on."""
    failed = records(spark, root, "access", ["ip", "ts", "status", "path"], F.col("status") >= 400)
    known = F.coalesce((F.col("ip") != "") & F.col("ts").isNotNull(), F.lit(False))
    errors = records(spark, root, "error", ["ts", "level", "message", "client"], (F.col("client") != "") & F.col("ts").isNotNull())
    errors = errors.select(F.col("client").alias("who"), "ts", F.struct("record_id", "ts", "level", "message").alias("event"))
    found = next_event(failed.filter(known).withColumn("who", F.col("ip")), errors, seconds)
    every = found.unionByName(failed.filter(~known), allowMissingColumns=True)
    delay = F.expr("timestampdiff(MICROSECOND, ts, event.ts)") / 1e6
    return every.select("record_id", "ip", "ts", "status", "path", F.col("event.record_id").alias("error_id"), "event.level", "event.message", delay.alias("delay_s"))


def web_visits(spark: SparkSession, root: str, seconds: int = VISIT_BLOCK_SECONDS) -> DataFrame:
    """Visits: requests of one address and agent with no more than 30 minutes between neighbours.

    Requests are first joined to visits inside a block of time.  That leaves
    few parts of visits per block, which are then joined across blocks.
    """
    kept = records(spark, root, "access", ["ip", "user_agent", "ts", "status", "bytes_sent", "path"], (F.col("ip") != "") & F.col("ts").isNotNull())
    kept = kept.withColumn("user_agent", F.coalesce("user_agent", F.lit(""))).withColumn("block", time_block("ts", seconds)).withColumn("at", micros("ts"))

    def apart(rows: DataFrame, keys: list[str], order: list[str], start: str, end: str) -> DataFrame:
        """Numbers the visits of each key: a gap of more than 30 minutes before a row begins one."""
        in_order = Window.partitionBy(*keys).orderBy(*order)
        gap = F.coalesce(F.col(start) - F.lag(end).over(in_order) > VISIT_GAP, F.lit(False))
        return rows.withColumn("gap", gap.cast("int")).withColumn("visit", F.sum("gap").over(in_order))

    def ends(first: Column, last: Column, counts: list[Column]) -> list[Column]:
        return [F.min(first).alias("first"), F.max(last).alias("last"), *counts]

    here = F.struct("at", "record_id", "path")
    visitor = ["ip", "user_agent"]
    parts = apart(kept, [*visitor, "block"], ["at", "record_id"], "at", "at").groupBy(*visitor, "block", "visit").agg(*ends(here, here, [
        F.count("*").alias("n_requests"), F.count_if(F.col("status") >= 400).alias("n_failed"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_sent")]))
    parts = parts.withColumn("start", F.col("first.at")).withColumn("end", F.col("last.at")).drop("visit")
    whole = apart(parts, visitor, ["start"], "start", "end").groupBy(*visitor, "visit").agg(*ends(F.col("first"), F.col("last"), [F.sum(c).alias(c) for c in ("n_requests", "n_failed", "bytes_sent")]))
    time = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}.at, timestamp_ntz'1970-01-01 00:00:00')")
    return whole.select(*visitor, time("first").alias("start_ts"), time("last").alias("end_ts"), "n_requests", "n_failed", "bytes_sent",
                        F.col("first.path").alias("entry_path"), F.col("last.path").alias("exit_path"))


def client_activity(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors, FTP records and transfers of every client address, counted in one pass over all four tables."""
    one, failed = F.lit(1), F.coalesce(F.col("status") >= 400, F.lit(False)).cast("int")
    counted = {
        "access": ("ip", ["status"], {"n_requests": one, "n_failed_requests": failed}),
        "error": ("client", [], {"n_errors": one}),
        "ftp": ("ip", ["action"], {"n_ftp": one, "n_failed_logins": F.coalesce(F.col("action") == "LOGIN_FAILED", F.lit(False)).cast("int")}),
        "transfer": ("remote_host", ["size_bytes"], {"n_transfers": one, "bytes_transferred": F.col("size_bytes")}),
    }
    names = [name for *_, counts in counted.values() for name in counts]
    parts = []
    for kind, (who, columns, counts) in counted.items():
        rows = records(spark, root, kind, [who, "ts", *columns], F.col(who) != "")
        parts.append(rows.select(F.col(who).alias("address"), "ts", *[counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names]))
    return reduce(DataFrame.unionByName, parts).groupBy("address").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names], F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def sessions_of(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """FTP connections in cleaned vsftpd lines (``file_id``, ``line_offset``, ``line``; copies allowed).

    A connection is known by its process number and the offset of its CONNECT
    line.  Each block of a file passes on the last such offset per process.
    """
    line = F.col("line")
    own = blocked(lines.filter(line.rlike(PID)), block_bytes)
    own = evaluate_once(own, "action", V.action_of(V.marker_index(line)))
    own = own.select("file_id", "_block", "line_offset", "line", "action", F.regexp_extract(line, PID, 1).try_cast("bigint").alias("pid"),
                     F.when(F.col("action") == "CONNECT", F.col("line_offset")).alias("opened"))
    process = ["file_id", "pid"]
    last = own.groupBy(*process, "_block").agg(F.max("opened").alias("before"))
    earlier = Window.partitionBy(*process).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    entering = last.withColumn("before", F.max("before").over(earlier)).filter("before is not null")
    upto = Window.partitionBy("file_id", "_block", "pid").orderBy("line_offset")
    known = own.withColumn("opened", F.max("opened").over(upto)).join(entering, [*process, "_block"], "left")

    def text(pattern: str) -> Column:
        found = F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))
        return F.when(found.isNotNull(), F.struct("line_offset", found.alias("text")))

    size = F.coalesce(F.regexp_extract(line, TRANSFERRED, 1).try_cast("bigint"), F.lit(0))
    read = known.select(*process, F.coalesce("opened", "before", F.lit(-1)).alias("opened"), "line_offset", "action", V.event_time(line).alias("ts"),
                        text(V.CLIENT).alias("ip"), text(SESSION_USER).alias("username"), size.alias("size"))
    counts = {"n_logins": "LOGIN", "n_failed_logins": "LOGIN_FAILED", "n_uploads": "UPLOAD", "n_downloads": "DOWNLOAD"}
    sizes = {"bytes_up": "UPLOAD", "bytes_down": "DOWNLOAD"}
    return read.groupBy(*process, "opened").agg(
        F.min("line_offset").alias("start_offset"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.min("ip").getField("text").alias("ip"), F.max("username").getField("text").alias("username"),
        *[F.count_if(F.col("action") == action).alias(n) for n, action in counts.items()],
        *[F.sum(F.when(F.col("action") == action, F.col("size")).otherwise(0)).alias(n) for n, action in sizes.items()]).drop("opened")


def ftp_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per FTP connection: who connected, whether the login worked and how much was transferred."""
    return sessions_of(raw_clean_lines(spark, root, "ftp")).select(
        "file_id", "pid", "start_offset", "start_ts", "end_ts", "ip", "username", "n_logins", "n_failed_logins", "n_uploads", "n_downloads", "bytes_up", "bytes_down")


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements, used by tests.

EXPLAIN_FAILURES_SQL = """
WITH a AS (SELECT DISTINCT record_id, ip, ts, status, path FROM access_records WHERE status >= 400),
e AS (SELECT DISTINCT record_id, ts, level, message, client FROM error_records WHERE client <> '' AND ts IS NOT NULL),
firsts AS (SELECT client, ts, min(record_id) AS record_id FROM e GROUP BY ALL),
f AS (SELECT firsts.*, level, message FROM firsts JOIN e USING (record_id, client, ts))
SELECT a.record_id, a.ip, a.ts, a.status, a.path, f.record_id AS error_id, f.level, f.message,
  date_diff('microsecond', a.ts, f.ts) / 1e6 AS delay_s
FROM a ASOF LEFT JOIN f ON a.ip = f.client AND a.ts <= f.ts
"""
WEB_VISITS_SQL = """
WITH r AS (SELECT DISTINCT record_id, ip, coalesce(user_agent, '') AS user_agent, ts, status, bytes_sent, path
  FROM access_records WHERE ip <> '' AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, false)::INT AS gap FROM r
  WINDOW w AS (PARTITION BY ip, user_agent ORDER BY ts, record_id)),
v AS (SELECT *, sum(gap) OVER (PARTITION BY ip, user_agent ORDER BY ts, record_id) AS visit FROM g)
SELECT ip, user_agent, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_requests,
  count(*) FILTER (status >= 400) AS n_failed, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
  (list(path ORDER BY ts, record_id))[1] AS entry_path, (list(path ORDER BY ts, record_id))[-1] AS exit_path
FROM v GROUP BY ip, user_agent, visit
"""
CLIENT_ACTIVITY_SQL = """
WITH every AS (
  SELECT ip AS address, ts, 1 AS r, (status >= 400)::INT AS fr, 0 AS e, 0 AS f, 0 AS fl, 0 AS t, 0 AS b FROM (SELECT DISTINCT record_id, ip, ts, status FROM access_records)
  UNION ALL SELECT client, ts, 0, 0, 1, 0, 0, 0, 0 FROM (SELECT DISTINCT record_id, client, ts FROM error_records)
  UNION ALL SELECT ip, ts, 0, 0, 0, 1, (action = 'LOGIN_FAILED')::INT, 0, 0 FROM (SELECT DISTINCT record_id, ip, ts, action FROM ftp_records)
  UNION ALL SELECT remote_host, ts, 0, 0, 0, 0, 0, 1, size_bytes FROM (SELECT DISTINCT record_id, remote_host, ts, size_bytes FROM transfer_records))
SELECT address, sum(r)::BIGINT AS n_requests, coalesce(sum(fr), 0)::BIGINT AS n_failed_requests, sum(e)::BIGINT AS n_errors, sum(f)::BIGINT AS n_ftp,
  coalesce(sum(fl), 0)::BIGINT AS n_failed_logins, sum(t)::BIGINT AS n_transfers, coalesce(sum(b), 0)::BIGINT AS bytes_transferred, min(ts) AS first_ts, max(ts) AS last_ts
FROM every WHERE address <> '' GROUP BY address
"""
FTP_SESSIONS_SQL = f"""
WITH l AS (SELECT *, regexp_extract(line, '\\[pid ([0-9]+)\\]', 1) AS p FROM {_clean_lines_sql(["vsftpd_lines"])}),
x AS (SELECT file_id, line_offset, line, action, ts, p::BIGINT AS pid,
  coalesce(try_cast(regexp_extract(line, '.*, ([0-9]+) bytes', 1, 's') AS BIGINT), 0) AS size,
  nullif(regexp_extract(line, 'Client "([^"]+)"', 1), '') AS ip, nullif(regexp_extract(line, '\\[pid [0-9]+\\] \\[([^\\]]+)\\]', 1), '') AS username
  FROM l JOIN ({FTP_ACTION_SQL}) USING (file_id, line_offset) JOIN ({TS_FTP_SQL}) USING (file_id, line_offset) WHERE p <> ''),
n AS (SELECT *, count(*) FILTER (action = 'CONNECT') OVER (PARTITION BY file_id, pid ORDER BY line_offset) AS session FROM x)
SELECT file_id, pid, min(line_offset) AS start_offset, min(ts) AS start_ts, max(ts) AS end_ts,
  arg_min(ip, line_offset) FILTER (ip IS NOT NULL) AS ip, arg_max(username, line_offset) FILTER (username IS NOT NULL) AS username,
  count(*) FILTER (action = 'LOGIN') AS n_logins, count(*) FILTER (action = 'LOGIN_FAILED') AS n_failed_logins,
  count(*) FILTER (action = 'UPLOAD') AS n_uploads, count(*) FILTER (action = 'DOWNLOAD') AS n_downloads,
  coalesce(sum(size) FILTER (action = 'UPLOAD'), 0)::BIGINT AS bytes_up, coalesce(sum(size) FILTER (action = 'DOWNLOAD'), 0)::BIGINT AS bytes_down
FROM n GROUP BY file_id, pid, session
"""
