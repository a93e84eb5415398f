"""Batch jobs over the raw movie topic: blank filtering, validation and republishing reports."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J
from reelmood.operators import movies as M
from reelmood.session import code_fingerprint, content_key, shared_dir
from reelmood.sources.tables import table_path
from reelmood.sources.topics import read_topic
from reelmood.streaming import sinks


def raw_topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic(spark, table_path(tables, "movie_messages"))


def nonblank(messages: DataFrame) -> DataFrame:
    """Messages whose value is not null and not empty after trimming spaces, CR and LF."""
    return messages.where(~J.is_blank("msg_value"))


def nonblank_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records with a non-blank value, returned untrimmed."""
    return nonblank(raw_topic(spark, tables)).select("msg_offset", "msg_value")


# Raw record tables already opened in this process, by folder.
_RAW_TABLES: dict = {}


def raw_table(spark: SparkSession, tables: str) -> DataFrame:
    """``operators.movies.raw_records`` of the raw topic, written once per application and reused.

    Validation, review counts, republishing and crawl coverage reports all
    read this narrow table, so the raw documents are parsed once per run and
    the reports' lineage ends at the written files.
    """
    topic = raw_topic(spark, tables)
    key = content_key(topic)
    path = f"{shared_dir(spark)}/reelmood/tables/{code_fingerprint()}/{spark.sparkContext.applicationId}/{key}/raw_records"
    if path not in _RAW_TABLES:
        if not sinks.is_committed(spark, path, 0):
            sinks.write_batch(M.raw_records(topic), path, 0, skip_empty=False)
        _RAW_TABLES[path] = sinks.read_appended(spark, path).drop(sinks.BATCH_COL)
    return _RAW_TABLES[path]


def validate_raw(records: DataFrame) -> DataFrame:
    """Each non-blank raw record marked valid or rejected (``malformed`` / ``schema``)."""
    return records.where(~F.col("blank")).select("msg_offset", "valid", "reason", "movie_id")


def validate_raw_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records checked against the raw movie schema (reviews need no sentiment)."""
    return validate_raw(raw_table(spark, tables))


def reviewed(records: DataFrame) -> DataFrame:
    """Valid raw documents with at least one review; every republished copy gives a row."""
    return records.where(F.col("valid") & (F.col("n_reviews") > 0)).select("msg_offset", "movie_id", "n_reviews")


def reviewed_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Valid raw documents that have reviews, with their review count."""
    return reviewed(raw_table(spark, tables))


def republished(records: DataFrame) -> DataFrame:
    """Movie ids published in two or more records, with how often and over what span.

    Distinct values are counted on the SHA-256 digests of the untrimmed text,
    so the shuffle carries 32-byte digests instead of whole documents; the
    distinct count first groups by (id, digest), which spreads one heavily
    republished movie over many tasks.
    """
    ids = records.where(F.col("doc_id").isNotNull())
    return (
        ids.groupBy(F.col("doc_id").alias("movie_id"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("digest").alias("n_distinct_values"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        .where(F.col("n_records") >= 2)
    )


def republished_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Raw documents published more than once."""
    return republished(raw_table(spark, tables))


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per distinct non-null value: its first record (smallest offset) and its copy count.

    Grouping is on the SHA-256 digest of the exact text; ``min`` over
    ``(offset, value)`` carries the value through the partial aggregation, so
    a value republished a million times is combined map-side.
    """
    keyed = messages.where(F.col("msg_value").isNotNull()).select(
        F.sha2("msg_value", 256).alias("digest"), F.struct("msg_offset", "msg_value").alias("rec")
    )
    agg = keyed.groupBy("digest").agg(F.min("rec").alias("first"), F.count(F.lit(1)).alias("n_copies"))
    return agg.select(F.col("first.msg_offset").alias("msg_offset"), F.col("first.msg_value").alias("msg_value"), "n_copies")


# DuckDB statement of ``nonblank_messages`` over the raw topic table, used as a cross-check.
NONBLANK_MESSAGES_SQL = """
SELECT msg_offset, msg_value
FROM movie_messages
WHERE msg_value IS NOT NULL AND trim(msg_value, ' ' || chr(13) || chr(10)) <> ''
"""
