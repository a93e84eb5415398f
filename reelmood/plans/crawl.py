"""Jobs over the stored catalog and review responses of the movie crawl.

The crawl asked the movie service for each release year and result page,
then for the first page of reviews of every listed movie. These jobs turn
the stored answers into movie documents and report on the crawl.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J
from reelmood.session import run_dir
from reelmood.sources import responses as R
from reelmood.sources.tables import read_table


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_pages")


def _reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "review_pages")


def flatten_catalog(catalog_pages: DataFrame) -> DataFrame:
    """One row per movie listed by the latest in-range catalog pages."""
    rows = R.listings(catalog_pages)
    e = F.col("entry")
    return rows.select(
        "release_year",
        "page",
        "position",
        R.entry_movie_id(e).alias("movie_id"),
        R.optional_string(e, "$.title").alias("title"),
        R.optional_string(e, "$.release_date").alias("release_date"),
        R.optional_string(e, "$.original_language").alias("original_language"),
        R.optional_int_list(e, "$.genre_ids").alias("genre_ids"),
    )


def flatten_catalog_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog listings in the crawl range, one row per listed movie."""
    return flatten_catalog(_catalog(spark, tables))


def flatten_reviews(review_pages: DataFrame) -> DataFrame:
    """One row per review on the latest first page of each movie's reviews, in page order."""
    latest = R.latest_review_pages(review_pages)
    rows = latest.select("movie_id", "total_results", F.posexplode("results").alias("position", "r"))
    r = F.col("r")
    return rows.select(
        "movie_id",
        "position",
        R.optional_string(r, "$.id").alias("review_id"),
        R.optional_string(r, "$.author").alias("author"),
        R.optional_string(r, "$.url").alias("url"),
        R.optional_string(r, "$.content").alias("content"),
        "total_results",
    )


def flatten_review_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews from the stored review responses, first page only."""
    return flatten_reviews(_reviews(spark, tables))


def attach_reviews(catalog_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Listings joined to their movie's latest review response, with its review count.

    Both sides are keyed by movie id and the review side carries only
    ``(movie_id, n_results)``, so the shuffle join moves small rows; a movie
    listed on several pages simply matches several listings.
    """
    listed = R.listings(catalog_pages).select(
        "release_year", "page", "position", R.entry_movie_id(F.col("entry")).alias("movie_id")
    )
    latest = R.latest_review_pages(review_pages, with_results=False).select(
        F.col("movie_id").alias("rid"), F.col("n_results").alias("n_reviews")
    )
    joined = listed.join(latest, listed["movie_id"].cast("bigint") == latest["rid"], "inner")
    return joined.select("release_year", "page", "position", "movie_id", F.col("n_reviews").cast("int"))


def attach_reviews_to_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Each in-range listing with the review count of its movie's latest review response."""
    return attach_reviews(_catalog(spark, tables), _reviews(spark, tables))


def movie_documents(catalog_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Movie documents built from listings plus their reviews, for listings with reviews.

    The document is the listing entry with every field kept as returned and a
    ``comments`` list holding the review page's results in order.
    """
    listed = R.listings(catalog_pages).select(
        "release_year", "page", "position", "entry", R.entry_movie_id(F.col("entry")).alias("movie_id")
    ).where(F.col("movie_id").isNotNull())
    latest = R.latest_review_pages(review_pages).where(F.col("n_results") > 0).select(
        F.col("movie_id").alias("rid"), "results", F.col("n_results").alias("n_reviews")
    )
    joined = listed.join(latest, listed["movie_id"].cast("bigint") == latest["rid"], "inner")
    return joined.select(
        "release_year", "page", "position", "movie_id", F.col("n_reviews").cast("int"), with_comments("entry", "results").alias("document")
    )


def with_comments(entry: str, results: str) -> Column:
    """A catalog entry's fields and the movie's reviews as one JSON document."""
    fields = F.map_filter(F.variant_get(entry, "$", "map<string,variant>"), lambda k, v: k != "comments")
    return F.to_json(F.map_concat(fields, F.create_map(F.lit("comments"), F.to_variant_object(results))))


def ingest_movies_from_api_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Publish movie documents to a new raw-topic landing, report failed responses beside it, and return the documents."""
    out = run_dir(spark, "ingest")
    return ingest(_catalog(spark, tables), _reviews(spark, tables), f"{out}/topic", f"{out}/rejected", f"{out}/snapshot")


def rejected_responses(catalog_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Every unusable response of either table with the reason it cannot be used."""
    cat = R.with_body(catalog_pages).where(~F.col("ok")).select(
        F.lit("catalog").alias("source"), F.col("response_id"), "http_status", R.failure_reason().alias("reason")
    )
    rev = R.with_body(review_pages).where(~F.col("ok")).select(
        F.lit("review").alias("source"), F.col("request_id").alias("response_id"), "http_status", R.failure_reason().alias("reason")
    )
    return cat.unionByName(rev)


def rejected_api_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog and review responses that cannot be used, with the reason."""
    return rejected_responses(_catalog(spark, tables), _reviews(spark, tables))


def crawl_report(catalog_pages: DataFrame) -> DataFrame:
    """Per requested release year: responses, failures, pages covered and movies listed."""
    parsed = R.with_body(catalog_pages)
    counts = parsed.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(~F.col("ok")).alias("n_failed"),
    )
    in_pages = catalog_pages.where(F.col("page").between(R.FIRST_PAGE, R.LAST_PAGE))
    latest = R.latest_successful(in_pages, ["release_year", "page"], "response_id", {"n": F.size("results")})
    pages = latest.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n").cast("bigint").alias("n_listings")
    )
    out = counts.join(pages, "release_year", "left")
    return out.select(
        "release_year",
        "n_responses",
        "n_failed",
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
        F.col("release_year").between(R.FIRST_YEAR, R.LAST_YEAR).alias("in_range"),
    )


def catalog_crawl_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summary of the catalog crawl per requested release year."""
    return crawl_report(_catalog(spark, tables))


def missing_from_topic(catalog_pages: DataFrame, review_pages: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Crawled movies with reviews whose id never appears on the raw topic.

    Every usable in-range catalog response counts (not only the latest).
    ``raw_records`` is ``operators.movies.raw_records`` of the topic; it is
    reduced to distinct ids before the anti-join, so its shuffle is one small
    row per movie.
    """
    ok = R.with_body(catalog_pages.where(R.in_crawl_range())).where("ok")
    entries = ok.select(F.explode("results").alias("entry"))
    ids = entries.where(J.is_whole_long(F.col("entry"), "$.id")).select(
        F.variant_get("entry", "$.id", "bigint").alias("movie_id")
    ).distinct()
    reviewed = R.latest_review_pages(review_pages, with_results=False).where(F.col("n_results") > 0).select(
        "movie_id", F.col("n_results").cast("int").alias("n_reviews")
    )
    topic_ids = raw_records.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("movie_id")).distinct()
    return ids.join(reviewed, "movie_id", "inner").join(topic_ids, "movie_id", "left_anti")


def catalog_movies_missing_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Crawled, reviewed movies that never reached the raw topic."""
    from reelmood.plans.topics import raw_table

    return missing_from_topic(_catalog(spark, tables), _reviews(spark, tables), raw_table(spark, tables))


# DuckDB statement of ``rejected_api_responses``, used as a cross-check. A body is
# usable when it is valid JSON whose top level is an object with a ``results`` array.
REJECTED_API_RESPONSES_SQL = """
WITH r AS (
  SELECT 'catalog' AS source, response_id, http_status, body FROM catalog_pages
  UNION ALL
  SELECT 'review' AS source, request_id AS response_id, http_status, body FROM review_pages
), judged AS (
  SELECT source, response_id, http_status,
         CASE WHEN http_status IS NULL THEN 'no_answer'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
              WHEN json_type(body) <> 'OBJECT' THEN 'bad_body'
              WHEN coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'bad_body'
         END AS reason
  FROM r
)
SELECT source, response_id, http_status, reason FROM judged WHERE reason IS NOT NULL
"""


def ingest(
    catalog_pages: DataFrame,
    review_pages: DataFrame,
    landing: str,
    rejected: str,
    snapshot: str | None = None,
) -> DataFrame:
    """Build movie documents, publish them unkeyed to a topic landing and report failures.

    With ``snapshot`` the published documents are also written as a new NDJSON
    snapshot version, ``<snapshot>/version=<ms>``, which replaces the older
    versions for readers (``latest_snapshot_path``) without deleting them.
    Returns the published documents (built once, cached, for all outputs).
    """
    from reelmood.sources.topics import publish_to_landing

    docs = movie_documents(catalog_pages, review_pages).cache()
    ordered = docs.withColumn("_order", F.struct("release_year", "page", "position"))
    publish_to_landing(ordered, landing, "document", "_order")
    if snapshot:
        version = int(time.time() * 1000)
        docs.orderBy("release_year", "page", "position").select("document").write.text(f"{snapshot}/version={version}")
    rejected_responses(catalog_pages, review_pages).write.mode("append").parquet(rejected)
    return docs


def latest_snapshot_path(spark: SparkSession, snapshot: str) -> str:
    """Folder of the newest NDJSON snapshot version written by ``ingest``."""
    versions = spark.read.text(snapshot).select(F.max("version")).first()[0]
    return f"{snapshot}/version={versions}"


def review_coverage(review_pages: DataFrame) -> DataFrame:
    """Per movie, reviews fetched on the stored first page against the service's total.

    The crawl asked only for the first page of reviews; ``n_missing`` is what
    further pages would have added (null when the total is unknown).
    """
    latest = R.latest_review_pages(review_pages, with_results=False)
    return latest.select(
        "movie_id",
        F.col("n_results").cast("int").alias("n_fetched"),
        "total_results",
        F.when(F.col("total_results").isNotNull(), F.greatest(F.col("total_results") - F.col("n_results"), F.lit(0)))
        .cast("int")
        .alias("n_missing"),
    )


def review_page_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews fetched per movie versus the total the service reported."""
    return review_coverage(_reviews(spark, tables))


# DuckDB statement of ``catalog_crawl_report``, used as a cross-check.
CATALOG_CRAWL_REPORT_SQL = """
WITH r AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN body IS NOT NULL AND json_valid(body)
                THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), '') = 'ARRAY'
                ELSE false END, false) AS ok
  FROM catalog_pages
), counts AS (
  SELECT release_year, count(*) AS n_responses, count(*) FILTER (WHERE NOT ok) AS n_failed
  FROM r GROUP BY release_year
), latest AS (
  SELECT release_year, page, CASE WHEN ok THEN json_array_length(body, '$.results') END AS n,
         row_number() OVER (PARTITION BY release_year, page ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r WHERE ok AND page BETWEEN 1 AND 999
), pages AS (
  SELECT release_year, count(*) AS n_pages, sum(n) AS n_listings FROM latest WHERE rn = 1 GROUP BY release_year
)
SELECT c.release_year, c.n_responses, c.n_failed, coalesce(p.n_pages, 0) AS n_pages,
       CAST(coalesce(p.n_listings, 0) AS BIGINT) AS n_listings, c.release_year BETWEEN 1950 AND 2016 AS in_range
FROM counts c LEFT JOIN pages p USING (release_year)
"""

# DuckDB statement of ``flatten_review_pages``, used as a cross-check.
FLATTEN_REVIEW_PAGES_SQL = """
WITH ok AS (
  SELECT movie_id, request_id, fetched_at, body
  FROM review_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
), usable AS (
  SELECT * FROM ok WHERE json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), '') = 'ARRAY'
), latest AS (
  SELECT movie_id, body, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM usable
), reviews AS (
  SELECT movie_id, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i
  FROM latest WHERE rn = 1
)
SELECT movie_id, CAST(i AS INTEGER) AS position,
       CASE WHEN json_type(body, '$.results[' || i || '].id') = 'VARCHAR' THEN json_extract_string(body, '$.results[' || i || '].id') END AS review_id,
       CASE WHEN json_type(body, '$.results[' || i || '].author') = 'VARCHAR' THEN json_extract_string(body, '$.results[' || i || '].author') END AS author,
       CASE WHEN json_type(body, '$.results[' || i || '].url') = 'VARCHAR' THEN json_extract_string(body, '$.results[' || i || '].url') END AS url,
       CASE WHEN json_type(body, '$.results[' || i || '].content') = 'VARCHAR' THEN json_extract_string(body, '$.results[' || i || '].content') END AS content,
       CASE WHEN json_type(body, '$.total_results') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.total_results') AS INTEGER) END AS total_results
FROM reviews
"""


def listing_changes(catalog_pages: DataFrame) -> DataFrame:
    """Movies whose listing differs between successful fetches of the same (year, page).

    Each listing is reduced to a SHA-256 digest of its JSON text before
    grouping, so the shuffle carries digests, not listings.
    """
    ok = R.with_body(catalog_pages.where(R.in_crawl_range())).where("ok")
    entries = ok.select("release_year", "page", "response_id", F.explode("results").alias("entry"))
    keyed = entries.where(J.is_whole_long(F.col("entry"), "$.id")).select(
        "release_year",
        "page",
        F.variant_get("entry", "$.id", "bigint").alias("movie_id"),
        "response_id",
        F.sha2(F.to_json("entry"), 256).alias("digest"),
    )
    return (
        keyed.groupBy("release_year", "page", "movie_id")
        .agg(F.countDistinct("response_id").alias("n_fetches"), F.countDistinct("digest").alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def catalog_listing_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog listings that changed between fetches of the same page."""
    return listing_changes(_catalog(spark, tables))


# DuckDB statement of ``attach_reviews_to_catalog``, used as a cross-check. A listing's
# id counts when it is a whole number in the signed 32-bit range.
ATTACH_REVIEWS_TO_CATALOG_SQL = """
WITH cat AS (
  SELECT response_id, release_year, page, fetched_at, body FROM catalog_pages
  WHERE release_year BETWEEN 1950 AND 2016 AND page BETWEEN 1 AND 999
    AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), cat_ok AS (
  SELECT * FROM cat WHERE json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), '') = 'ARRAY'
), cat_latest AS (
  SELECT *, row_number() OVER (PARTITION BY release_year, page ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM cat_ok
), positions AS (
  SELECT release_year, page, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i
  FROM cat_latest WHERE rn = 1
), listings AS (
  SELECT release_year, page, i, json_extract(body, '$.results[' || i || ']') AS entry FROM positions
), ids AS (
  SELECT release_year, page, i,
         CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND CAST(json_extract(entry, '$.id') AS DOUBLE) = floor(CAST(json_extract(entry, '$.id') AS DOUBLE))
                   AND CAST(json_extract(entry, '$.id') AS DOUBLE) BETWEEN -2147483648 AND 2147483647
              THEN CAST(CAST(json_extract(entry, '$.id') AS DOUBLE) AS INTEGER) END AS movie_id
  FROM listings
), rev_ok AS (
  SELECT movie_id, request_id, fetched_at, body FROM review_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
), rev_usable AS (
  SELECT * FROM rev_ok WHERE json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), '') = 'ARRAY'
), rev_latest AS (
  SELECT movie_id, json_array_length(body, '$.results') AS n,
         row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM rev_usable
)
SELECT l.release_year, l.page, CAST(l.i AS INTEGER) AS position, l.movie_id, CAST(r.n AS INTEGER) AS n_reviews
FROM ids l JOIN rev_latest r ON r.rn = 1 AND CAST(l.movie_id AS BIGINT) = r.movie_id
"""


# DuckDB statement of ``flatten_catalog_pages``, used as a cross-check.
FLATTEN_CATALOG_PAGES_SQL = """
WITH cat AS (
  SELECT response_id, release_year, page, fetched_at, body FROM catalog_pages
  WHERE release_year BETWEEN 1950 AND 2016 AND page BETWEEN 1 AND 999
    AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), cat_ok AS (
  SELECT * FROM cat WHERE json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), '') = 'ARRAY'
), cat_latest AS (
  SELECT *, row_number() OVER (PARTITION BY release_year, page ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM cat_ok
), positions AS (
  SELECT release_year, page, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i
  FROM cat_latest WHERE rn = 1
), listings AS (
  SELECT release_year, page, i, json_extract(body, '$.results[' || i || ']') AS entry FROM positions
), typed AS (
  SELECT release_year, page, i, entry,
         CASE WHEN json_type(entry, '$.genre_ids') = 'ARRAY' THEN json_extract(entry, '$.genre_ids[*]') END AS genres
  FROM listings
)
SELECT release_year, page, CAST(i AS INTEGER) AS position,
       CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract(entry, '$.id') AS DOUBLE) = floor(CAST(json_extract(entry, '$.id') AS DOUBLE))
                 AND CAST(json_extract(entry, '$.id') AS DOUBLE) BETWEEN -2147483648 AND 2147483647
            THEN CAST(CAST(json_extract(entry, '$.id') AS DOUBLE) AS INTEGER) END AS movie_id,
       CASE WHEN json_type(entry, '$.title') = 'VARCHAR' THEN json_extract_string(entry, '$.title') END AS title,
       CASE WHEN json_type(entry, '$.release_date') = 'VARCHAR' THEN json_extract_string(entry, '$.release_date') END AS release_date,
       CASE WHEN json_type(entry, '$.original_language') = 'VARCHAR' THEN json_extract_string(entry, '$.original_language') END AS original_language,
       CASE WHEN genres IS NOT NULL AND coalesce(list_bool_and(list_transform(genres, lambda g:
                 json_type(g) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(g AS DOUBLE) = floor(CAST(g AS DOUBLE))
                 AND CAST(g AS DOUBLE) BETWEEN -2147483648 AND 2147483647)), true)
            THEN list_transform(genres, lambda g: CAST(CAST(g AS DOUBLE) AS INTEGER)) END AS genre_ids
FROM typed
"""
