"""Reading the tables that sit beside a landed feed, and shared folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sources.feed import read_feed

TARGET_SCHEMA = (
    "sample_id bigint, first_name string, last_name string, info_id bigint, info string, updated_at timestamp"
)
OFFSETS_SCHEMA = (
    "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string"
)
CAPTURE_SCHEMA = "topic string, database_name string, schema_name string, table_name string, captured boolean"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "change_feed"))


def target_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TARGET_SCHEMA).parquet(table_path(tables_dir, "sample_details"))


def read_target(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TARGET_SCHEMA).parquet(path)


def offsets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(OFFSETS_SCHEMA).parquet(table_path(tables_dir, "consumer_offsets"))


def capture_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CAPTURE_SCHEMA).parquet(table_path(tables_dir, "capture_tables"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without
    the setting gets a folder of its own (and the setting is filled in);
    on a cluster a missing setting is an error, never a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    d = tempfile.mkdtemp(prefix="rowtide-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a derived table that feeds several consumers.

    A reliable checkpoint in the shared folder: the table is computed once,
    survives the loss of executors, and later reads do not parse the feed
    again.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder of ``job`` under the shared folder, stable for the same inputs,
    so that a rerun finds what an earlier run wrote."""
    full = [i if "://" in i else os.path.abspath(i) for i in inputs]
    tag = hashlib.sha1("\x00".join(full).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "rowtide", job, tag)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that appears as a whole; one that is there already stays."""
    part, fs = _file_system(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(part)
    out.write(text.encode())
    out.close()
    if not fs.rename(part, spark._jvm.org.apache.hadoop.fs.Path(path)) and not exists(spark, path):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    p, fs = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of each file of a table, so that a later
    run can tell whether the table is still the same."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it is small.

    The count is one cheap action; above ``max_rows`` the plain DataFrame is
    returned and the join shuffles as usual.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
