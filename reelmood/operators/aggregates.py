"""Metrics over the scored movies: counts and positive-review rates.

Every function takes a *movie table* — one row per distinct valid scored
record, as built by ``operators.movies.movie_table`` — batch or streaming,
and returns the metric. The movie table already holds only small typed
values (the review texts are reduced to their word and character counts), so
each metric reads a few narrow columns and groups by its key. Spark
aggregates partially on the map side, so a key that holds a third of all
rows (``en``, a popular year) is combined before the shuffle and cannot
overload one task.

Rates are summed as ``(positives, reviews)`` and divided only at the end, so
per-batch or per-partition results combine exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.measures import positive_rate, release_month, release_year


# Review fields are read as ``reviews.<field>`` (one array per field) so Parquet
# scans of the movie table read only the nested fields a metric uses.
def _sentiments():
    return F.col("reviews.sentiment")


def _n_positive():
    return F.aggregate(_sentiments(), F.lit(0).cast("bigint"), lambda acc, s: acc + s.cast("bigint"))


def _n_reviews():
    return F.size(_sentiments()).cast("bigint")


def _rates(per_record: DataFrame, keys: list) -> DataFrame:
    out = (
        per_record.groupBy(*keys)
        .agg(F.sum("n_positive").alias("n_positive"), F.sum("n_reviews").alias("n_reviews"))
        .where(F.col("n_reviews") > 0)
    )
    return out.select(*keys, "n_positive", "n_reviews", positive_rate("n_positive", "n_reviews").alias("positive_rate"))


def _per_record(movies: DataFrame, **keys) -> DataFrame:
    return movies.select(*[e.alias(k) for k, e in keys.items()], _n_positive().alias("n_positive"), _n_reviews().alias("n_reviews"))


def movies_by_language(movies: DataFrame) -> DataFrame:
    return movies.groupBy("original_language").agg(F.count(F.lit(1)).alias("n_movies"))


def reviews_by_sentiment(movies: DataFrame) -> DataFrame:
    return (
        movies.select(F.explode(_sentiments()).alias("sentiment"))
        .groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )


def reviews_by_month(movies: DataFrame) -> DataFrame:
    recs = movies.select(release_month("release_date").alias("month"), _n_reviews().alias("n"))
    return (
        recs.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("n").alias("n_reviews"))
        .where(F.col("n_reviews") > 0)
    )


def positive_rate_by_month(movies: DataFrame) -> DataFrame:
    recs = _per_record(movies, month=release_month("release_date"))
    return _rates(recs.where(F.col("month").isNotNull()), ["month"])


def positive_rate_by_year(movies: DataFrame) -> DataFrame:
    recs = _per_record(movies, year=release_year("release_date"))
    return _rates(recs.where(F.col("year").isNotNull()), ["year"])


def positive_rate_by_language_year(movies: DataFrame) -> DataFrame:
    recs = _per_record(movies, original_language=F.col("original_language"), year=release_year("release_date"))
    return _rates(recs.where(F.col("year").isNotNull()), ["original_language", "year"])


def positive_rate_by_genre_list(movies: DataFrame) -> DataFrame:
    """Keyed by the whole ordered list: ``[18, 28]`` and ``[28, 18]`` are different groups."""
    return _rates(_per_record(movies, genre_ids=F.col("genre_ids")), ["genre_ids"])


def positive_rate_by_genre(movies: DataFrame) -> DataFrame:
    """Each review counts once under every element of its movie's genre list."""
    recs = _per_record(movies, genre_ids=F.col("genre_ids"))
    per_genre = recs.select(F.explode("genre_ids").alias("genre_id"), "n_positive", "n_reviews")
    return _rates(per_genre, ["genre_id"])


def movies_by_genre_id(movies: DataFrame) -> DataFrame:
    """Counts (movie, genre) pairs: every list element, repeats included."""
    return (
        movies.select(F.explode("genre_ids").alias("genre_id"))
        .groupBy("genre_id")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def movies_by_genre_name(movies: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Pairs per named genre; ids missing from the genre table are dropped.

    Pairs are counted per id first, so the join sees one row per distinct id
    and Spark (with adaptive execution) picks a broadcast or a shuffle join
    from the measured sizes of both sides.
    """
    by_id = movies_by_genre_id(movies)
    names = genre_names.select(F.col("genre_id").cast("bigint").alias("gid"), "genre_name")
    joined = by_id.join(names, by_id["genre_id"].cast("bigint") == names["gid"], "inner")
    return joined.groupBy("genre_name").agg(F.sum("n_movies").alias("n_movies"))


def sentiment_by_language(movies: DataFrame) -> DataFrame:
    return (
        movies.select("original_language", F.explode(_sentiments()).alias("sentiment"))
        .groupBy("original_language", "sentiment")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )


def analyzed_movie_word_counts(movies: DataFrame) -> DataFrame:
    """Each valid record with the total word count of its reviews (``comment_words``)."""
    words = F.aggregate(F.col("reviews.words"), F.lit(0).cast("bigint"), lambda acc, w: acc + w)
    return movies.select("msg_offset", "movie_id", words.alias("comment_words"))


def review_length_by_sentiment(movies: DataFrame) -> DataFrame:
    pairs = F.arrays_zip(F.col("reviews.sentiment").alias("sentiment"), F.col("reviews.words").alias("words"))
    return (
        movies.select(F.inline(pairs))
        .groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("words").alias("total_words"))
        .select("sentiment", "n_reviews", "total_words", (F.col("total_words") / F.col("n_reviews")).alias("avg_words"))
    )


def top_reviewed_movies(movies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` movies with most distinct review ids over all their valid records.

    Republished documents add nothing because review ids are de-duplicated
    per movie; the (movie, review) pairs are shuffled by both keys, so one
    movie with a huge review list still spreads over many tasks. Spark plans
    the ordered limit as a per-partition top-n and a merge.
    """
    pairs = movies.select("movie_id", F.explode("reviews.id").alias("review_id")).distinct()
    counts = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    top = counts.orderBy(F.col("n_reviews").desc(), F.col("movie_id").asc()).limit(n)
    w = Window.orderBy(F.col("n_reviews").desc(), F.col("movie_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "movie_id", "n_reviews")


def approx_distinct_authors_by_language(movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct review authors per language.

    ``rsd`` is the relative standard deviation of the sketch. Languages whose
    records hold no review give 0.
    """
    return (
        movies.select("original_language", F.explode_outer("reviews.author").alias("author"))
        .groupBy("original_language")
        .agg(F.approx_count_distinct("author", rsd).cast("double").alias("n_authors"))
    )


def approx_review_length_quantiles(movies: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Exact review counts and approximate median and 90th percentile of review length.

    Length counts Unicode characters. ``percentile_approx`` keeps a bounded
    sketch per group (rank error about ``1/accuracy``), merged across tasks.
    """
    q = F.percentile_approx("chars", [0.5, 0.9], accuracy)
    pairs = F.arrays_zip(F.col("reviews.sentiment").alias("sentiment"), F.col("reviews.chars").alias("chars"))
    return (
        movies.select(F.inline(pairs))
        .groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("q"))
        .select(
            "sentiment",
            "n_reviews",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def authors_across_languages(movies: DataFrame) -> DataFrame:
    """Review authors who wrote about movies in two or more original languages.

    Reviews are counted per (author, language) first — a partial aggregate,
    so one prolific author is combined map-side — and each author then
    gathers at most one entry per language.
    """
    pairs = movies.select("original_language", F.explode("reviews.author").alias("author"))
    per_lang = pairs.groupBy("author", "original_language").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_lang.groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n_languages"),
            F.sum("n").alias("n_reviews"),
            F.array_sort(F.collect_list(F.struct("original_language", F.col("n").alias("n_reviews")))).alias("languages"),
        )
        .where(F.col("n_languages") >= 2)
    )


def positive_rate_by_decade(movies: DataFrame) -> DataFrame:
    """Positive share of reviews per release decade (``"2010"`` for 2010 to 2019), by review."""
    year = release_year("release_date")
    recs = _per_record(movies, decade=F.when(year.isNotNull(), F.concat(F.substring(year, 1, 3), F.lit("0"))))
    return _rates(recs.where(F.col("decade").isNotNull()), ["decade"])
