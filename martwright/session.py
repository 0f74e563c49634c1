"""Session helpers: a configured SparkSession and the shared work folder.

Every job in this library treats timestamps as zone-less wall time (``timestamp_ntz``)
and does its date arithmetic without a zone, but a few built-ins (``from_utc_timestamp``,
``unix_micros``) need a session zone, so sessions are pinned to UTC.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "martwright",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect.

    AQE stays on so shuffle partitions coalesce at run time and skewed join
    partitions are split; broadcast joins are left to Spark's size estimate
    (``spark.sql.autoBroadcastJoinThreshold``) with sort-merge beyond it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC, which every job relies on for zone-aware built-ins."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs write their tables, checkpoints and stream state below it, so on a cluster
    everything lands on shared storage. It is read from the session; the deployment
    (or a test) sets it.
    """
    value = spark.sparkContext.getConf().get(WORK_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # the session's warehouse folder, shared storage on a cluster
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martwright-work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value.rstrip("/") + "/rdd-checkpoints")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/martwright/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
