"""Message topics: the raw movie topic and the scored topic.

A topic has the columns ``msg_offset, msg_ts, msg_key, msg_value``. Two
backends give the same columns:

* a Parquet landing (a file or a folder of files), read as a batch or as a
  file stream, which is how topics are replayed and tested;
* Kafka, through Spark's Kafka connector, when it is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.session import path_exists

TOPIC_SCHEMA = "msg_offset BIGINT, msg_ts TIMESTAMP, msg_key STRING, msg_value STRING"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic landing."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_topic(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a topic landing folder; each new file is new records.

    ``file_glob`` keeps only matching file names (a landing that shares its
    folder with other tables). ``max_files_per_trigger`` bounds a micro-batch
    so a large backlog is consumed in steps instead of one giant first batch.
    For a landing written by a streaming file sink, pass its folder itself:
    Spark then reads only the files the sink's commit log lists.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Kafka topic with the landing's columns (needs the spark-sql-kafka package)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def publish_to_kafka(values: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "document") -> None:
    """Send each value unkeyed (null key) to a Kafka topic."""
    (
        values.select(F.lit(None).cast("binary").alias("key"), F.col(value_col).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_to_landing(
    values: DataFrame, path: str, value_col: str = "document", order_col: str | None = None, after: int = -1
) -> None:
    """Append values to a Parquet topic landing as unkeyed records.

    Offsets continue after the landing's current maximum and after ``after``, the
    last offset of what the topic holds elsewhere. They are ascending in
    ``order_col`` order (a distributed sort) with gaps between partitions, as
    topic offsets may have; no single task numbers all rows.
    """
    spark = values.sparkSession
    start = None
    if path_exists(spark, path):
        start = spark.read.schema(TOPIC_SCHEMA).parquet(path).agg(F.max("msg_offset")).first()[0]
    base = max(after, -1 if start is None else start) + 1
    if order_col:
        values = values.orderBy(order_col)
    as_records(values, value_col, base).write.mode("append").parquet(path)


def as_records(values: DataFrame, value_col: str = "document", first_offset: int = 0) -> DataFrame:
    """Values as unkeyed topic records, with offsets that ascend in the order of the rows."""
    return values.select(
        (F.lit(first_offset) + F.monotonically_increasing_id()).cast("bigint").alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col(value_col).cast("string").alias("msg_value"),
    )
