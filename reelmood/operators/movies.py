"""Typing, validation and unnesting of movie documents taken from a topic.

All functions are plain ``DataFrame -> DataFrame`` transformations, so the
same code serves a batch read of a topic landing and a streaming read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J
from reelmood.functions.measures import word_count


def with_documents(messages: DataFrame, scored: bool = True, value_col: str = "msg_value") -> DataFrame:
    """Add ``blank``, ``doc`` (VARIANT or null), ``valid`` and ``reason`` to each message.

    The document is parsed exactly once per message (see ``jsondoc.with_document``).
    """
    parsed = J.with_document(messages, value_col).withColumn("blank", J.is_blank(value_col))
    valid = J.is_valid_movie(F.col("doc"), scored)
    return parsed.select(*messages.columns, "blank", "doc", valid.alias("valid")).withColumn(
        "reason", J.rejection_reason(F.col("doc"), F.col("valid"))
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``msg_offset``: rows that share an offset are copies of one record.

    Call it after projecting the few columns a job needs, so the shuffle
    moves small rows instead of whole documents; the map side drops copies
    that land in the same partition before anything is shuffled.

    On a batch, copies are whole-row duplicates (the topic promises that
    rows sharing an offset are equal), so ``distinct`` does it with a
    hash aggregate on the projected columns. On a stream, state is keyed by
    the offset alone.
    """
    if df.isStreaming:
        return df.dropDuplicates(["msg_offset"])
    return df.distinct()


def valid_movies(
    messages: DataFrame, *fields, scored: bool = True, dedupe: bool = True, dedupe_within: str | None = None
) -> DataFrame:
    """Valid documents as ``msg_offset`` plus the requested typed columns.

    ``fields`` are Column expressions over ``doc`` (see ``movie_columns``).
    With ``dedupe`` the copies of a record collapse to one row. On a stream,
    ``dedupe_within`` (e.g. ``"1 day"``) bounds the state: copies are
    recognised only while their publish time is within that delay of the
    stream's watermark, and older offsets leave the state store.
    """
    if dedupe_within and messages.isStreaming:
        docs = with_documents(messages.select("msg_offset", "msg_ts", "msg_value"), scored=scored)
        out = docs.where("valid").select("msg_offset", "msg_ts", *fields)
        if not dedupe:
            return out.drop("msg_ts")
        bounded = out.withWatermark("msg_ts", dedupe_within).dropDuplicatesWithinWatermark(["msg_offset"])
        return bounded.drop("msg_ts")
    docs = with_documents(messages.select("msg_offset", "msg_value"), scored=scored)
    out = docs.where("valid").select("msg_offset", *fields)
    return distinct_records(out) if dedupe else out


def movie_columns(doc: str = "doc") -> dict:
    """Typed column expressions over a validated document, by output name."""
    d = F.col(doc)
    return {
        "movie_id": J.get_int(d, "id"),
        "title": J.get_string(d, "title"),
        "release_date": J.get_string(d, "release_date"),
        "original_language": J.get_string(d, "original_language"),
        "genre_ids": J.get_genre_ids(d),
        "n_reviews": J.review_count(d),
        "n_genres": F.size(J.as_array(d, "$.genre_ids")),
    }


def pick(*names: str, doc: str = "doc") -> list:
    cols = movie_columns(doc)
    return [cols[n].alias(n) for n in names]


def reviews_col(fields: str, doc: str = "doc"):
    """The document's reviews decoded with only ``fields`` (e.g. ``"sentiment:int"``)."""
    return J.get_reviews(F.col(doc), fields)


def rejected_messages(messages: DataFrame, scored: bool = True) -> DataFrame:
    """Non-blank messages that fail validation: ``msg_offset, reason, msg_value``."""
    docs = with_documents(messages.select("msg_offset", "msg_value"), scored=scored)
    return docs.where(~F.col("blank") & ~F.col("valid")).select("msg_offset", "reason", "msg_value")


def explode_reviews(movies: DataFrame, reviews: str = "reviews") -> DataFrame:
    """One row per review with its zero-based ``position``; an empty list gives no rows."""
    others = [c for c in movies.columns if c != reviews]
    return movies.select(*others, F.posexplode(reviews).alias("position", "review"))


def explode_genres(movies: DataFrame, genres: str = "genre_ids") -> DataFrame:
    """One row per genre list element, repeats included; an empty list gives no rows."""
    others = [c for c in movies.columns if c != genres]
    return movies.select(*others, F.posexplode(genres).alias("position", "genre_id"))


def movie_table(messages: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """One row per distinct valid scored record: the typed fields every metric needs.

    Columns ``msg_offset, movie_id, title, release_date, original_language,
    genre_ids, reviews``; each review keeps ``id, author, sentiment`` and the
    ``words`` and ``chars`` of its text instead of the text itself, so the
    table is a small fraction of the topic and metrics read narrow columns.
    Works on a batch or a stream (see ``valid_movies`` for ``dedupe_within``).
    """
    reviews = F.transform(
        reviews_col("id:string,author:string,content:string,sentiment:int"),
        lambda r: F.struct(
            r["id"].alias("id"),
            r["author"].alias("author"),
            r["sentiment"].alias("sentiment"),
            word_count(r["content"]).cast("bigint").alias("words"),
            F.length(r["content"]).alias("chars"),
        ),
    )
    return valid_movies(
        messages,
        *pick("movie_id", "title", "release_date", "original_language", "genre_ids"),
        reviews.alias("reviews"),
        dedupe_within=dedupe_within,
    )


def raw_records(messages: DataFrame) -> DataFrame:
    """One narrow row per raw-topic message: its outcome against the raw schema and its keys.

    Columns ``msg_offset, msg_ts, blank, valid, reason, movie_id`` (when valid),
    ``n_reviews`` (when valid), ``doc_id`` (the id whenever the value is one
    JSON object with a whole-number id) and ``digest`` (SHA-256 of the
    untrimmed value). Every raw-topic report reads these few columns instead
    of parsing the documents again.
    """
    docs = with_documents(messages.select("msg_offset", "msg_ts", "msg_value"), scored=False)
    d = F.col("doc")
    return docs.select(
        "msg_offset",
        "msg_ts",
        "blank",
        "valid",
        "reason",
        F.when(F.col("valid"), J.get_int(d, "id")).alias("movie_id"),
        F.when(F.col("valid"), J.review_count(d)).alias("n_reviews"),
        F.when(J.is_whole_long(d, "$.id"), F.variant_get(d, "$.id", "bigint")).alias("doc_id"),
        F.sha2("msg_value", 256).alias("digest"),
    )
