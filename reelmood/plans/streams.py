"""Streaming jobs run to completion over a topic landing, returning their output table.

Each job streams its topic from the landing folder, keeps its checkpoint and
outputs below the shared folder (``spark.checkpoint.dir``) in a place keyed
by the run and the input folder, drains what is there (``availableNow``) and
reads the result back. Running it again in the same run resumes from the
checkpoint, so nothing is counted or written twice. A run is one application,
unless ``spark.reelmood.run`` names it: applications with the same name
continue each other's streams.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators import aggregates as A
from reelmood.session import shared_dir
from reelmood.sources.tables import read_table
from reelmood.sources.topics import stream_topic
from reelmood.streaming import jobs as JB
from reelmood.streaming import sinks

# Topic files that one micro-batch reads at most; a longer backlog takes several batches.
FILES_PER_BATCH = 1000


def job_dir(spark: SparkSession, job: str, tables: str) -> str:
    key = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    run = spark.conf.get("spark.reelmood.run", spark.sparkContext.applicationId)
    return f"{shared_dir(spark)}/reelmood/streams/{run}/{job}/{key}"


# A stream's source must be a folder or a pattern: as a pattern, the name fits a table in one file and in many.
def _scored_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_topic(spark, f"{tables.rstrip('/')}/scored_messages.parque[t]", max_files_per_trigger=FILES_PER_BATCH)


def _raw_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_topic(spark, f"{tables.rstrip('/')}/movie_messages.parque[t]", max_files_per_trigger=FILES_PER_BATCH)


def _metric(spark: SparkSession, tables: str, job: str, metric, order_by: list) -> DataFrame:
    base = job_dir(spark, job, tables)
    q = JB.start_metric(_scored_stream(spark, tables), metric, f"{base}/series", f"{base}/checkpoint", order_by)
    q.awaitTermination()
    return sinks.latest_snapshot(spark, f"{base}/series")


def stream_movies_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of valid movies per language over the scored topic stream."""
    return _metric(spark, tables, "movies_by_language", A.movies_by_language, ["original_language"])


def stream_reviews_by_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of reviews per sentiment class."""
    return _metric(spark, tables, "reviews_by_sentiment", A.reviews_by_sentiment, ["sentiment"])


def stream_reviews_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of reviews per release month."""
    return _metric(spark, tables, "reviews_by_month", A.reviews_by_month, ["month"])


def stream_positive_rate_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Running positive rate per release month."""
    return _metric(spark, tables, "positive_rate_by_month", A.positive_rate_by_month, ["month"])


def stream_positive_rate_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Running positive rate per release year; invalid records are set aside by a second stream, with a reason."""
    stream_rejected_messages(spark, tables)
    return _metric(spark, tables, "positive_rate_by_year", A.positive_rate_by_year, ["year"])


def stream_movies_by_genre_id(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of (movie, genre) pairs per genre id."""
    return _metric(spark, tables, "movies_by_genre_id", A.movies_by_genre_id, ["genre_id"])


def stream_positive_rate_by_genre_list(spark: SparkSession, tables: str) -> DataFrame:
    """Running positive rate per whole ordered genre list."""
    return _metric(spark, tables, "positive_rate_by_genre_list", A.positive_rate_by_genre_list, ["genre_ids"])


def stream_positive_rate_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Running positive rate per single genre id."""
    return _metric(spark, tables, "positive_rate_by_genre", A.positive_rate_by_genre, ["genre_id"])


def stream_movies_by_genre_name(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of (movie, genre) pairs per named genre.

    The stream keeps running counts per genre id; names are joined when the
    snapshot is read, so the genre table can change without touching state.
    """
    by_id = _metric(spark, tables, "movies_by_genre_id", A.movies_by_genre_id, ["genre_id"])
    names = read_table(spark, tables, "genre_names").select(F.col("genre_id").cast("bigint").alias("gid"), "genre_name")
    joined = by_id.join(names, by_id["genre_id"].cast("bigint") == names["gid"])
    return joined.groupBy("genre_name").agg(F.sum("n_movies").alias("n_movies"))


def year_series_chart_data(spark: SparkSession, tables: str) -> DataFrame:
    """The year series for the live chart: sorted by year, at most 200 points."""
    base = job_dir(spark, "year_chart", tables)
    q = JB.start_year_chart(_scored_stream(spark, tables), f"{base}/series", f"{base}/checkpoint", 200)
    q.awaitTermination()
    return sinks.latest_snapshot(spark, f"{base}/series")


def archive_scored_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Every scored-topic record archived batch by batch, read back once per record."""
    base = job_dir(spark, "archive_scored", tables)
    archive = f"{base}/archive/run_id={JB.run_id_for(f'{base}/checkpoint')}"
    q = JB.start_archive(_scored_stream(spark, tables), archive, f"{base}/batch_counts", f"{base}/checkpoint")
    q.awaitTermination()
    return JB.read_archive(spark, archive)


def archive_raw_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-null raw-topic value appended verbatim to a text archive."""
    base = job_dir(spark, "archive_raw", tables)
    q = JB.start_raw_archive(_raw_stream(spark, tables), f"{base}/archive", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.schema("msg_offset bigint, msg_value string").json(f"{base}/archive")


def stream_batch_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Record count of each micro-batch of the scored topic stream."""
    base = job_dir(spark, "batch_counts", tables)
    q = JB.start_batch_counts(_scored_stream(spark, tables), f"{base}/counts", f"{base}/checkpoint")
    q.awaitTermination()
    return sinks.read_appended(spark, f"{base}/counts").drop(sinks.BATCH_COL).withColumnRenamed("batch", "batch_id")


def drain_scored_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of what was read while draining the scored topic backlog."""
    base = job_dir(spark, "drain_scored", tables)
    q = JB.start_drain(_scored_stream(spark, tables), f"{base}/counts", f"{base}/checkpoint")
    q.awaitTermination()
    return sinks.latest_snapshot(spark, f"{base}/counts")


def dedupe_republished_documents(spark: SparkSession, tables: str) -> DataFrame:
    """First record of each distinct raw document value, with its copy count."""
    base = job_dir(spark, "first_copies", tables)
    q = JB.start_first_copies(_raw_stream(spark, tables), f"{base}/merged", f"{base}/checkpoint")
    q.awaitTermination()
    return JB.read_first_copies(spark, f"{base}/merged")


def upsert_latest_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid scored document per movie, merged batch by batch."""
    base = job_dir(spark, "latest_movies", tables)
    q = JB.start_latest_movies(_scored_stream(spark, tables), f"{base}/merged", f"{base}/checkpoint")
    q.awaitTermination()
    return JB.read_latest_movies(spark, f"{base}/merged")


def stream_rejected_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined scored-topic records with the reason."""
    base = job_dir(spark, "quarantine", tables)
    q = JB.start_quarantine(_scored_stream(spark, tables), f"{base}/rejected", f"{base}/checkpoint")
    q.awaitTermination()
    return sinks.read_appended(spark, f"{base}/rejected", "msg_offset bigint, reason string, msg_value string").select(
        "msg_offset", "reason", "msg_value"
    )


def stream_analyzed_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Valid scored records with their review word count, as they arrive."""
    base = job_dir(spark, "analyzed", tables)
    q = JB.start_analyzed(_scored_stream(spark, tables), f"{base}/analyzed", f"{base}/checkpoint")
    q.awaitTermination()
    return sinks.read_appended(spark, f"{base}/analyzed").select("msg_offset", "movie_id", "comment_words")


def score_movie_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Raw documents scored as they arrive, read back from the scored topic that the stream publishes."""
    from reelmood.plans.corpus import pinned_model

    base = job_dir(spark, "score_stream", tables)
    model = pinned_model(spark, tables, f"{base}/model")
    q = JB.start_scoring(_raw_stream(spark, tables), model, f"{base}/scored", f"{base}/rejected", f"{base}/checkpoint")
    q.awaitTermination()
    scored = sinks.read_appended(spark, f"{base}/scored").dropDuplicates(["msg_offset"])
    return scored.select("msg_offset", "n_reviews", "n_positive", F.col("msg_value").alias("document"))


def stream_positive_rate_by_language_year(spark: SparkSession, tables: str) -> DataFrame:
    """Running positive rate per original language and release year."""
    return _metric(
        spark, tables, "positive_rate_by_language_year", A.positive_rate_by_language_year, ["original_language", "year"]
    )


def stream_positive_rate_by_decade(spark: SparkSession, tables: str) -> DataFrame:
    """Running positive rate per release decade, for the live chart."""
    return _metric(spark, tables, "positive_rate_by_decade", A.positive_rate_by_decade, ["decade"])
