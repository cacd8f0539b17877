"""Spark session defaults and the shared checkpoint folder.

Jobs run on whatever session the caller built; ``market_session`` only
fills in settings the jobs rely on (UTC session time zone, AQE) when they
are unset.  Lineage is cut with ``DataFrame.checkpoint()`` into the
cluster's ``spark.checkpoint.dir``; a local folder is chosen only when the
session names none, as in tests on one machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object whose member repeats keeps the last value, as most JSON
    # readers do, instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the job defaults that the session leaves unset."""
    for key, value in DEFAULTS.items():
        if key == "spark.sql.session.timeZone":
            # Every timestamp of the market tables is UTC; the jobs compare
            # them with UTC instants, so the session zone must be UTC.
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    local = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def market_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session for running the jobs on one machine."""
    spark = (
        SparkSession.builder.master(master)
        .appName("tidemark")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    return apply_defaults(spark)
