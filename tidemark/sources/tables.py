"""Readers of the stored market tables and the topic-positioning scans.

Every reader takes the folder that holds the tables and applies the
declared schema, so a missing or extra column in storage shows up at once
rather than as a silent type change.  Scans stay lazy: callers' filters and
projections reach the Parquet reader (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.session import apply_defaults

ENVELOPE_COLUMNS = [f.name for f in schemas.ENVELOPE.fields]
SCAN_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Start-up instant of the stored capture, used as the default start of scans.
DEFAULT_START = datetime(2026, 3, 2, 6, 0, 0, tzinfo=timezone.utc)
DEFAULT_WINDOW = timedelta(minutes=60)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread a scan over the cluster's cores when it has fewer splits than cores.

    A table stored as one large row group scans as a single task, which
    would leave the JSON decoding on one core.  When the scan already has at
    least as many splits as the cluster has cores (any large table) it is
    returned unchanged, so this never adds a shuffle at scale.  Hashing on
    the message position keeps the spread deterministic across task retries.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message log with the envelope schema."""
    apply_defaults(spark)
    log = spark.read.schema(schemas.ENVELOPE).parquet(table_path(tables_dir, "topic_log"))
    return spread(log, "partition", "offset")


def read_poll_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.schema(schemas.POLL_CYCLES).parquet(table_path(tables_dir, "poll_cycles"))


def read_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    frames = spark.read.schema(schemas.FEED_FRAMES).parquet(table_path(tables_dir, "feed_frames"))
    return spread(frames, "connection_id", "seq")


def follow_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured frames as a stream.  The pattern in the path lets the table be one file as well as a folder."""
    apply_defaults(spark)
    path = table_path(tables_dir, "feed_frames")
    return spark.readStream.schema(schemas.FEED_FRAMES).parquet(f"{path[:-1]}[{path[-1]}]")


def read_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    lines = spark.read.schema(schemas.PRICE_LINES).parquet(table_path(tables_dir, "price_lines"))
    return spread(lines, "file_name", "line_no")


def topic_filter(log: DataFrame, topic: str = "price") -> DataFrame:
    """Envelopes of one topic, all columns unchanged; exact, case-sensitive match."""
    return log.where(F.col("topic") == F.lit(topic))


def start_earliest(log: DataFrame, topic: str = "status") -> DataFrame:
    """Every message of a topic, from the first offset of each partition.

    Rows are ordered by offset within each partition (the order in which a
    consumer positioned at the earliest offset receives them); no global
    sort is needed, so this stays a per-partition sort.
    """
    return (
        topic_filter(log, topic)
        .select(*SCAN_COLUMNS)
        .repartition("partition")
        .sortWithinPartitions("partition", "offset")
    )


def start_latest(log: DataFrame, topic: str = "price", start=DEFAULT_START) -> DataFrame:
    """Messages a consumer positioned at the end of each partition at ``start`` reads.

    The end offset of a partition at ``start`` is one past the largest
    offset whose broker timestamp is at or before ``start``.  Later offsets
    count even when their timestamp is earlier.  The per-partition end
    offsets form one row per partition, so the join is broadcast.
    """
    msgs = topic_filter(log, topic).select(*SCAN_COLUMNS)
    ends = (
        msgs.where(F.col("timestamp") <= F.lit(start))
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("_end"))
    )
    return (
        msgs.join(F.broadcast(ends), "partition", "left")
        .where(F.col("offset") >= F.coalesce(F.col("_end"), F.lit(0)))
        .select(*SCAN_COLUMNS)
    )


def start_relative_time(
    log: DataFrame, topic: str = "price", start=DEFAULT_START, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Messages from the first offset whose timestamp is at least ``start - window``.

    Each partition is read from that offset to its end, including later
    messages with older timestamps; a partition with no such offset gives
    nothing.  The payload's own trade time plays no part.
    """
    msgs = topic_filter(log, topic).select(*SCAN_COLUMNS)
    firsts = (
        msgs.where(F.col("timestamp") >= F.lit(start - window))
        .groupBy("partition")
        .agg(F.min("offset").alias("_first"))
    )
    return (
        msgs.join(F.broadcast(firsts), "partition", "inner")
        .where(F.col("offset") >= F.col("_first"))
        .select(*SCAN_COLUMNS)
    )
