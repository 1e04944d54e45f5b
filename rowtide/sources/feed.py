"""Reading a landed broker feed.

The feed keeps the seven columns of Spark's Kafka source, so the same
operators run over files landed from a broker and over a live
``readStream.format("kafka")`` source. The schema is fixed and never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]
# A stream forgets old records by their time, so that takes part in telling copies there.
STREAM_RECORD_ID = [*RECORD_ID, "timestamp"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed feed (Parquet) with the fixed seven-column schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed feed files as a stream, with the fixed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics, starting_offsets: str | None = None,
                      **options) -> DataFrame:
    """Subscribe to the feed topics on a broker (needs the Kafka connector).

    ``starting_offsets`` is the JSON offset map of Spark's Kafka source; pass
    the committed offsets explicitly so that a missing commit fails the job
    rather than silently starting from the latest record.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*FEED_COLUMNS)


def kafka_starting_offsets(resume: DataFrame) -> str:
    """The ``startingOffsets`` option of the Kafka source for a restart.

    ``resume`` has ``topic, partition, start_offset, status`` (one row per
    partition, as computed from committed offsets). The rows are few (one per
    partition) and are collected. A partition without a usable commit is an
    error: starting anywhere else would skip or repeat records silently.
    """
    import json

    rows = resume.select("topic", "partition", "start_offset", "status").collect()
    bad = [r for r in rows if r.status != "ok"]
    if bad:
        where = ", ".join(f"{r.topic}[{r.partition}] ({r.status})" for r in bad[:20])
        raise RuntimeError(f"no usable committed offset for: {where}")
    out: dict = {}
    for r in rows:
        out.setdefault(r.topic, {})[str(r.partition)] = int(r.start_offset)
    return json.dumps(out, sort_keys=True)


def scan_topics(feed: DataFrame, topics) -> DataFrame:
    """Rows of the listed topics (exact, case-sensitive), repeats kept.

    The ``IN`` filter reaches the Parquet scan as a pushed filter.
    """
    return feed.where(F.col("topic").isin(list(topics))).select(*FEED_COLUMNS)


def spread_records(feed: DataFrame) -> DataFrame:
    """Give an input enough partitions for the CPU-heavy parse.

    A large feed already has far more file splits than cores and is left
    alone. A feed with fewer splits than the default parallelism (a few
    large Parquet row groups, say) is hash-partitioned by record id into
    twice as many partitions as there are cores; the later de-duplication
    on the record id then reuses that partitioning instead of shuffling
    again. A micro-batch often lies in a single file, so streams are always
    partitioned by what their de-duplication goes by, which needs no second
    shuffle then.
    """
    if feed.isStreaming:
        return feed.repartition(*STREAM_RECORD_ID)
    spark = feed.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() >= cores:
        return feed
    return feed.repartition(2 * cores, *RECORD_ID)


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per broker record ``(topic, partition, offset)``.

    Copies of a record are identical, so any copy may be kept. The hash
    aggregate combines copies map-side before the shuffle on the record id,
    which spreads evenly (the id is unique per record).
    """
    return feed.dropDuplicates(RECORD_ID)
