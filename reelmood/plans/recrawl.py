"""Jobs that carry a crawl on: what is left to fetch, and what changed since it was last published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J
from reelmood.plans.crawl import with_comments
from reelmood.plans.streams import job_dir
from reelmood.session import path_exists, run_dir
from reelmood.sources import responses as R
from reelmood.sources.tables import read_table, table_path
from reelmood.sources.topics import publish_to_landing, read_topic


def _attempts(responses: DataFrame, keys: list, id_col: str) -> DataFrame:
    """Per request: how often it was made, the latest answer's status, and whether any answer is usable."""
    latest = F.max_by("http_status", F.struct("fetched_at", id_col))
    return R.with_body(responses).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_attempts"), latest.alias("last_status"), F.max("ok").alias("answered")
    )


def remaining_requests(catalog_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """The requests that a complete crawl needs and that have no usable answer yet.

    Each year needs its pages up to the largest ``total_pages`` that it was told,
    at least one and at most the last page of the crawl; a year without any answer
    needs page 1. Each movie listed by the latest page answers needs its reviews.
    Requests are generated from these numbers, not from what was asked before, so
    those never made appear with no attempts.
    """
    spark = catalog_pages.sparkSession
    in_range = catalog_pages.where(R.in_crawl_range())
    told = F.when(J.is_whole_long(F.col("doc"), "$.total_pages"), F.try_variant_get("doc", "$.total_pages", "bigint"))
    totals = R.with_body(in_range).where("ok").groupBy("release_year").agg(F.max(told).alias("total"))
    years = spark.range(R.FIRST_YEAR, R.LAST_YEAR + 1).select(F.col("id").cast("int").alias("release_year"))
    last = F.greatest(F.lit(R.FIRST_PAGE), F.least(F.coalesce("total", F.lit(R.FIRST_PAGE)), F.lit(R.LAST_PAGE))).cast("int")
    pages = years.join(totals, "release_year", "left").select("release_year", F.explode(F.sequence(F.lit(R.FIRST_PAGE), last)).alias("page"))

    listed = R.listings(catalog_pages).where(J.is_whole_long(F.col("entry"), "$.id"))
    movies = listed.select(F.variant_get("entry", "$.id", "bigint").alias("movie_id")).distinct()

    def unanswered(needed: DataFrame, made: DataFrame, keys: list, kind: str) -> DataFrame:
        left = needed.join(made, keys, "left").where(~F.coalesce("answered", F.lit(False)))
        known = lambda name, type_: F.col(name).cast(type_) if name in keys else F.lit(None).cast(type_).alias(name)
        return left.select(
            F.lit(kind).alias("kind"),
            known("release_year", "int"),
            known("page", "int"),
            known("movie_id", "bigint"),
            F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
            F.col("last_status").cast("int").alias("last_status"),
        )

    page = ["release_year", "page"]
    of_catalog = unanswered(pages, _attempts(in_range, page, "response_id"), page, "catalog")
    return of_catalog.unionByName(unanswered(movies, _attempts(review_pages, ["movie_id"], "request_id"), ["movie_id"], "reviews"))


def remaining_crawl_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog and review requests that a resumed crawl still has to make."""
    return remaining_requests(read_table(spark, tables, "catalog_pages"), read_table(spark, tables, "review_pages"))


def crawl_changes(catalog_pages: DataFrame, review_pages: DataFrame, topic: DataFrame) -> DataFrame:
    """Crawled movies with reviews that the topic lacks (``new``) or last had with other contents (``changed``).

    A movie listed several times counts as in the latest answer, at the first
    position there. Contents are compared by digests of ``functions.jsondoc.canonical``,
    so the topic's side of the join is one narrow row per movie, and a movie that was
    published very often is reduced before the shuffle. Columns: movie_id, change,
    last_offset (of the topic's last record of the movie), n_reviews, document.
    """
    listed = R.listings(catalog_pages).where(J.is_whole_long(F.col("entry"), "$.id"))
    listed = listed.withColumn("movie_id", F.variant_get("entry", "$.id", "bigint"))
    place = F.struct("fetched_at", "response_id", -F.col("position"))
    movies = listed.groupBy("movie_id").agg(F.max_by("entry", place).alias("entry"))
    reviewed = R.latest_review_pages(review_pages).where(F.col("n_results") > 0)
    crawled = movies.join(reviewed, "movie_id").select("movie_id", F.col("n_results").cast("int").alias("n_reviews"), with_comments("entry", "results").alias("document"))
    digest = F.sha2(J.canonical(F.col("doc")), 256)
    crawled = J.with_document(crawled, "document").select("movie_id", "n_reviews", "document", digest.alias("digest"))

    records = J.with_document(topic.select("msg_offset", "msg_value"), "msg_value").where(J.is_whole_long(F.col("doc"), "$.id"))
    records = records.select(F.variant_get("doc", "$.id", "bigint").alias("movie_id"), "msg_offset", digest.alias("published"))
    last = records.groupBy("movie_id").agg(F.max(F.struct("msg_offset", "published")).alias("last")).select("movie_id", "last.*")
    return (
        crawled.join(last, "movie_id", "left")
        .where(~F.col("digest").eqNullSafe(F.col("published")))
        .select("movie_id", F.when(F.col("msg_offset").isNull(), "new").otherwise("changed").alias("change"), F.col("msg_offset").alias("last_offset"), "n_reviews", "document")
    )


def publish_changes(catalog_pages: DataFrame, review_pages: DataFrame, topic: str, landing: str, changes: str) -> DataFrame:
    """Publish what changed to a landing that continues a stored topic, and return it.

    The topic is what ``topic`` and ``landing`` hold together, so a second run finds
    what the first one published. The changes are first written to ``changes``, a new
    folder: what is returned is what was published, not a new comparison.
    """
    spark = catalog_pages.sparkSession
    records = read_topic(spark, topic)
    if path_exists(spark, landing):
        records = records.unionByName(read_topic(spark, landing))
    crawl_changes(catalog_pages, review_pages, records).write.parquet(changes)
    found = spark.read.parquet(changes)
    last = records.agg(F.max("msg_offset")).first()[0]
    publish_to_landing(found, landing, "document", "movie_id", -1 if last is None else last)
    return found


def publish_crawl_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Publish crawled movies that are new or changed since they last reached the raw topic.

    The landing stays for the run (see ``plans.streams``), so running the job again publishes nothing twice.
    """
    landing = f"{job_dir(spark, 'crawl_changes', tables)}/topic"
    catalog, reviews = read_table(spark, tables, "catalog_pages"), read_table(spark, tables, "review_pages")
    return publish_changes(catalog, reviews, table_path(tables, "movie_messages"), landing, f"{run_dir(spark, 'crawl_changes')}/changes")
