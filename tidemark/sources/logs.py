"""Reading topic logs as keyed records.

A log is read with the fixed wire schema, never inferred.  Exported logs may
hold exact copies of a record (a replayed export); ``keyed_records`` keeps
each log position ``(partition, offset)`` once.  Keys and values stay
opaque bytes until the codec turns them into text and typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import COMMITS, STORE_SNAPSHOT, WIRE


def table_path(root: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A topic log exported as Parquet, read with the wire schema."""
    return spark.read.schema(WIRE).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, in any file system that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The same log as a stream.

    ``path`` is a log file or a folder of log files written in offset
    order; each file becomes part of one micro-batch.  A table saved by Spark
    is such a folder, even if its name ends in ``.parquet``.
    """
    reader = spark.readStream.schema(WIRE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               streaming: bool = True) -> DataFrame:
    """A live topic through Spark's Kafka source (needs the Kafka jar).

    Returns the wire columns, reading from the earliest retained offset.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic)
          .option("startingOffsets", "earliest")
          .option("includeHeaders", "true")
          .load())
    return df.select(*[f.name for f in WIRE.fields])


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMITS).parquet(path)


def read_store_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SNAPSHOT).parquet(path)


def epoch_ms(col: Column | str) -> Column:
    """Record time as milliseconds since the epoch (UTC)."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; null stays null, empty bytes give ''."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def distinct_positions(wire: DataFrame) -> DataFrame:
    """Keep each log position once; replayed rows are exact copies."""
    return wire.dropDuplicates(["partition", "offset"])


def keyed_records(wire: DataFrame, keep_headers: bool = False,
                  keep_topic: bool = False, once: bool = True) -> DataFrame:
    """Wire rows as keyed records with text key and payload.

    Columns: partition, offset, key, ts_ms, value_text (null for a
    tombstone, '' for an empty payload) and optionally topic and headers.
    Each (partition, offset) appears once; nothing is decoded or filtered.
    With ``once=False`` replayed copies are kept: a job whose per-record
    work and filters run first can drop them later (``distinct_positions``),
    when far fewer rows are left to shuffle.  Copies are equal rows, so the
    result is the same.
    """
    cols = [
        F.col("partition"),
        F.col("offset"),
        utf8_text("key").alias("key"),
        epoch_ms("timestamp").alias("ts_ms"),
        utf8_text("value").alias("value_text"),
    ]
    if keep_headers:
        cols.append(F.col("headers"))
    if keep_topic:
        cols.insert(0, F.col("topic"))
    # Project first: the de-duplication then shuffles only what is kept.
    projected = wire.select(*cols)
    return distinct_positions(projected) if once else projected
