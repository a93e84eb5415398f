"""Stored API responses: catalog pages per (release year, page) and review pages per movie.

A response is *successful* when ``http_status`` is 200 and its body is one
JSON object holding a ``results`` array; every other response is *failed*.
Where a request was retried or repeated, the latest successful response
(greatest ``fetched_at``, then greatest id) stands for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J

# The crawl covered these release years and result pages (both inclusive).
FIRST_YEAR, LAST_YEAR = 1950, 2016
FIRST_PAGE, LAST_PAGE = 1, 999


def with_body(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body or null), ``results`` (ARRAY<VARIANT> or null) and ``ok``."""
    parsed = J.with_document(responses, "body")
    results = J.as_array(F.col("doc"), "$.results")
    return parsed.select(
        "*",
        results.alias("results"),
        F.coalesce((F.col("http_status") == 200) & results.isNotNull(), F.lit(False)).alias("ok"),
    )


def failure_reason(ok: Column | str = "ok") -> Column:
    """``no_answer`` (no status), ``http_error`` (not 200) or ``bad_body``; null when successful."""
    ok = F.col(ok) if isinstance(ok, str) else ok
    return (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("http_status").isNull(), F.lit("no_answer"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .otherwise(F.lit("bad_body"))
    )


def in_crawl_range(year: str = "release_year", page: str = "page") -> Column:
    return F.col(year).between(FIRST_YEAR, LAST_YEAR) & F.col(page).between(FIRST_PAGE, LAST_PAGE)


def latest_successful(responses: DataFrame, keys: list, id_col: str, keep: dict) -> DataFrame:
    """Per key, the ``keep`` expressions (name -> Column over the parsed response) of the
    latest successful response.

    ``max_by`` is an ordinary partial aggregate: each task keeps one candidate
    per key before the shuffle, so a page fetched many times costs one row.
    """
    order = F.struct("fetched_at", id_col)
    ok = with_body(responses).where("ok")
    kept = F.struct(F.col(id_col), *[e.alias(n) for n, e in keep.items()])
    picked = ok.groupBy(*keys).agg(F.max_by(kept, order).alias("_latest"))
    return picked.select(*keys, "_latest.*")


def latest_results(responses: DataFrame, keys: list, id_col: str, keep: dict) -> DataFrame:
    """As ``latest_successful``, for expressions as large as the bodies.

    The winning ids are found from narrow rows. Then only the winners' bodies are
    joined and parsed, so no aggregate carries or sorts a body.
    """
    won = with_body(responses).where("ok").groupBy(*keys).agg(F.max(F.struct("fetched_at", id_col))[id_col].alias(id_col))
    winners = with_body(responses.join(won.select(id_col), id_col, "left_semi"))
    return winners.select(*keys, id_col, *[e.alias(n) for n, e in keep.items()])


def latest_catalog_pages(catalog_pages: DataFrame) -> DataFrame:
    """In-range (year, page) with the latest successful response: ``response_id, fetched_at, results``."""
    in_range = catalog_pages.where(in_crawl_range())
    keep = {"fetched_at": F.col("fetched_at"), "results": F.col("results")}
    return latest_results(in_range, ["release_year", "page"], "response_id", keep)


def latest_review_pages(review_pages: DataFrame, with_results: bool = True) -> DataFrame:
    """Per movie id, the latest successful review response.

    Columns ``movie_id, request_id, n_results, total_results`` and, with
    ``with_results``, the ``results`` list itself.
    """
    keep = {
        "n_results": F.size("results"),
        "total_results": F.when(
            J.is_whole_int(F.col("doc"), "$.total_results"), F.try_variant_get("doc", "$.total_results", "int")
        ),
    }
    if with_results:
        return latest_results(review_pages, ["movie_id"], "request_id", keep | {"results": F.col("results")})
    return latest_successful(review_pages, ["movie_id"], "request_id", keep)


def listings(catalog_pages: DataFrame) -> DataFrame:
    """One row per result entry of the latest in-range catalog pages (``position`` zero-based)."""
    pages = latest_catalog_pages(catalog_pages)
    return pages.select("release_year", "page", "response_id", "fetched_at", F.posexplode("results").alias("position", "entry"))


def entry_movie_id(entry: Column) -> Column:
    """The entry's id when it is a whole number in 32-bit range, else null."""
    return F.when(J.is_whole_int(entry, "$.id"), F.try_variant_get(entry, "$.id", "int"))


def optional_string(v: Column, path: str) -> Column:
    return F.when(J.is_string(v, path), F.variant_get(v, path, "string"))


def optional_int_list(v: Column, path: str) -> Column:
    arr = J.as_array(v, path)
    ok = F.coalesce(F.forall(arr, lambda g: J.is_whole_int(g)), F.lit(False))
    return F.when(ok, F.variant_get(v, path, "array<int>"))
