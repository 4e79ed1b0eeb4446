"""Session helpers.

Library code never creates a session behind the caller's back; these helpers
serve command-line use and tests.  ``checkpoint_dir`` reads the shared folder
a cluster names in ``spark.checkpoint.dir`` and only falls back to a caller's
folder when the setting is absent (as on a laptop).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "logsmith",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def plain_unions(spark: SparkSession) -> None:
    """Has Spark take the rows of a union as dealt by no key.

    Otherwise a union of tables that are all dealt by one key counts as dealt
    by it too.  If Spark then joins one of these tables in another way while
    the job runs, partition counts no longer match and the job fails.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's shared checkpoint folder, set up for ``checkpoint()``.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).
    Only when neither exists does it fall back: to ``fallback`` if given,
    else, in local mode only, to a new folder on this machine (a local run
    has no other machine to share with).  On a cluster without the setting
    it raises: checkpoints must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and fallback:
        configured = fallback
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="logsmith-checkpoint-", dir="/tmp")
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
