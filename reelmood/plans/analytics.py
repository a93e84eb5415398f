"""Batch analytics over the scored topic, one job per metric.

Each job takes the folder that holds the topic landings and dimension tables
(``<folder>/<table>.parquet``) and returns the result DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J
from reelmood.operators import aggregates as A
from reelmood.operators import movies as M
from reelmood.functions.measures import release_month, release_year
from reelmood.session import code_fingerprint, content_key, shared_dir
from reelmood.sources.tables import read_table
from reelmood.streaming import sinks
from reelmood.sources.topics import read_topic
from reelmood.sources.tables import table_path


def scored_topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic(spark, table_path(tables, "scored_messages"))


# Movie tables already opened in this process, by folder (the folder names the
# application and the topic files, and a written table never changes).
_MOVIE_TABLES: dict = {}


def scored_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The movie table of the scored topic, written once per application and reused.

    Parsing and validating every document is the expensive part of every
    metric; doing it once and writing the narrow typed result to the shared
    folder lets all metrics of a run read a small Parquet table (with column
    pruning) and cuts their lineage, so a lost executor re-reads the table
    instead of re-parsing the topic. The table is keyed by the topic's file
    list, with sizes and times, so new or replaced files give a new table.
    """
    topic = scored_topic(spark, tables)
    key = content_key(topic)
    path = f"{shared_dir(spark)}/reelmood/tables/{code_fingerprint()}/{spark.sparkContext.applicationId}/{key}/scored_movies"
    if path not in _MOVIE_TABLES:
        if not sinks.is_committed(spark, path, 0):
            sinks.write_batch(M.movie_table(topic), path, 0, skip_empty=False)
        _MOVIE_TABLES[path] = sinks.read_appended(spark, path).drop(sinks.BATCH_COL)
    return _MOVIE_TABLES[path]


def movies_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Valid movie records per original language."""
    return A.movies_by_language(scored_movies(spark, tables))


def reviews_by_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews per sentiment class."""
    return A.reviews_by_sentiment(scored_movies(spark, tables))


def reviews_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews per release month of their movie, all years pooled."""
    return A.reviews_by_month(scored_movies(spark, tables))


def positive_rate_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Positive share of reviews per release month."""
    return A.positive_rate_by_month(scored_movies(spark, tables))


def positive_rate_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Positive share of reviews per release year (the headline chart)."""
    return A.positive_rate_by_year(scored_movies(spark, tables))


def positive_rate_by_language_year(spark: SparkSession, tables: str) -> DataFrame:
    """Positive share of reviews per original language and release year."""
    return A.positive_rate_by_language_year(scored_movies(spark, tables))


def movies_by_genre_id(spark: SparkSession, tables: str) -> DataFrame:
    """(movie, genre) pairs per genre id, known or not."""
    return A.movies_by_genre_id(scored_movies(spark, tables))


def positive_rate_by_genre_list(spark: SparkSession, tables: str) -> DataFrame:
    """Positive share of reviews per whole ordered genre list."""
    return A.positive_rate_by_genre_list(scored_movies(spark, tables))


def positive_rate_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Positive share of reviews per single genre id."""
    return A.positive_rate_by_genre(scored_movies(spark, tables))


def movies_by_genre_name(spark: SparkSession, tables: str) -> DataFrame:
    """(movie, genre) pairs per named genre."""
    return A.movies_by_genre_name(scored_movies(spark, tables), read_table(spark, tables, "genre_names"))


def sentiment_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Positive and negative review counts per original language."""
    return A.sentiment_by_language(scored_movies(spark, tables))


def analyzed_movie_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Total review word count of each valid record."""
    return A.analyzed_movie_word_counts(scored_movies(spark, tables))


def review_length_by_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Review length in words, per sentiment class."""
    return A.review_length_by_sentiment(scored_movies(spark, tables))


def top_reviewed_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty movies with most distinct reviews."""
    return A.top_reviewed_movies(scored_movies(spark, tables), 20)


def approx_distinct_authors_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct review authors per original language."""
    return A.approx_distinct_authors_by_language(scored_movies(spark, tables))


def approx_review_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of review length per sentiment."""
    return A.approx_review_length_quantiles(scored_movies(spark, tables))


def validate_scored_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Valid scored records as a flat table."""
    return scored_movies(spark, tables).select(
        "msg_offset",
        "movie_id",
        "title",
        "release_date",
        "original_language",
        F.size("reviews").alias("n_reviews"),
        F.size("genre_ids").alias("n_genres"),
    )


def rejected_scored_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank scored records that fail the scored schema, with the reason."""
    rej = M.rejected_messages(scored_topic(spark, tables).select("msg_offset", "msg_value"), scored=True)
    return M.distinct_records(rej.select("msg_offset", "reason"))


def explode_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """One flat row per review of a valid scored record."""
    flat = M.explode_reviews(scored_movies(spark, tables).select("msg_offset", "movie_id", "release_date", "reviews"))
    return flat.select(
        "msg_offset",
        "position",
        "movie_id",
        F.col("review.id").alias("review_id"),
        F.col("review.author").alias("author"),
        F.col("review.sentiment").alias("sentiment"),
        "release_date",
    )


def explode_genres(spark: SparkSession, tables: str) -> DataFrame:
    """One row per genre list element of a valid scored record."""
    recs = scored_movies(spark, tables).select("msg_offset", "genre_ids")
    return M.explode_genres(recs).select("msg_offset", "position", "genre_id")


def movie_release_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Release year and month cut from each valid record's date string."""
    return scored_movies(spark, tables).select(
        "msg_offset",
        "release_date",
        release_year("release_date").alias("year"),
        release_month("release_date").alias("month"),
    )


def infer_schema(messages: DataFrame) -> DataFrame:
    """Parse a batch of JSON documents with one schema inferred from the whole batch.

    The schema is merged across all records by ``schema_of_variant_agg``, a
    distributed aggregate whose only output is the schema string; records are
    then decoded with it. Records that are not one JSON object give nulls.
    """
    docs = J.with_document(M.distinct_records(messages.select("msg_offset", "msg_value")), "msg_value").select(
        "msg_offset", "doc"
    )
    schema = docs.agg(F.schema_of_variant_agg("doc")).first()[0]
    if not schema or not schema.startswith("OBJECT<"):
        return docs.select("msg_offset")
    ddl = schema.replace("OBJECT<", "STRUCT<").replace(": VOID", ": STRING")
    return docs.select("msg_offset", F.try_variant_get("doc", "$", ddl).alias("r")).select("msg_offset", "r.*")


def infer_scored_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Scored documents decoded with a schema inferred from the batch, for the archive."""
    return infer_schema(scored_topic(spark, tables))


def review_authors_across_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Authors reviewing movies in several original languages, with review counts per language."""
    return A.authors_across_languages(scored_movies(spark, tables))


def review_sentiment_by_release_decade(spark: SparkSession, tables: str) -> DataFrame:
    """Positive share of reviews per release decade, a coarser series than years."""
    return A.positive_rate_by_decade(scored_movies(spark, tables))
