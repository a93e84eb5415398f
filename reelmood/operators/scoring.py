"""Scoring the reviews nested inside movie documents.

A document is *scorable* when it is one JSON object whose ``comments`` is a
list of objects with a string ``content``. Scoring sets (or overwrites)
``sentiment`` on every review — 1 for positive, 0 for negative — and leaves
every other field, unknown fields and nulls included, and the review order
as they were. Scoring a scored document again changes nothing.

The scorer is relational: reviews are unnested with their position, their
terms counted, joined to the model's weights and summed to a margin, then
the labels are gathered per document and written back into it. All steps
are Spark joins and aggregates keyed by the message offset, so documents are
shuffled once (by offset) and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J
from reelmood.operators import model as ML
from reelmood.operators import text as TX


def with_scorable(messages: DataFrame) -> DataFrame:
    """Non-blank messages with ``doc`` and ``reason`` (null when scorable)."""
    parsed = J.with_document(messages.where(~J.is_blank("msg_value")), "msg_value")
    reviews = J.as_array(F.col("doc"), "$.comments")
    ok = F.coalesce(F.forall(reviews, lambda r: J.is_string(r, "$.content")), F.lit(False))
    reason = F.when(F.col("doc").isNull(), F.lit("malformed")).when(~ok, F.lit("no_scorable_comments"))
    return parsed.withColumn("reason", reason)


def _set_field(obj_map, name: str, value):
    kept = F.map_filter(obj_map, lambda k, v: k != name)
    return F.map_concat(kept, F.create_map(F.lit(name), value))


def _patched(docs: DataFrame, sentiments) -> DataFrame:
    """``msg_offset, n_reviews, n_positive, document`` with ``sentiments`` (ARRAY<INT>) written into the reviews."""
    comments = J.as_array(F.col("doc"), "$.comments")
    patched = F.transform(
        comments,
        lambda r, i: _set_field(
            F.variant_get(r, "$", "map<string,variant>"), "sentiment", F.parse_json(sentiments[i].cast("string"))
        ),
    )
    doc_map = _set_field(F.variant_get(F.col("doc"), "$", "map<string,variant>"), "comments", F.to_variant_object(patched))
    return docs.select(
        "msg_offset",
        F.size(comments).alias("n_reviews"),
        F.aggregate(sentiments, F.lit(0), lambda acc, x: acc + x).alias("n_positive"),
        F.to_json(doc_map).alias("document"),
    )


def score_nested(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``msg_offset, n_reviews, n_positive, document`` for scorable ``docs`` (``msg_offset, doc``).

    Reviews are unnested, scored by joining their terms to the model, and the
    labels are joined back per document.
    """
    b = ML.intercept_of(model)
    default = 1 if b > 0 else 0
    reviews = docs.select("msg_offset", F.posexplode(J.get_reviews(F.col("doc"), "content:string")).alias("position", "r"))
    reviews = reviews.select("msg_offset", "position", F.col("r.content").alias("content"))
    counts = TX.term_counts(reviews, ["msg_offset", "position"], "content")
    m = ML.margins(counts, model, ["msg_offset", "position"], b)
    labels = m.select("msg_offset", "position", F.when(F.col("margin") > 0, 1).otherwise(0).alias("s"))
    per_doc = labels.groupBy("msg_offset").agg(F.map_from_entries(F.collect_list(F.struct("position", "s"))).alias("smap"))
    joined = docs.join(per_doc, "msg_offset", "left")
    comments = J.as_array(F.col("doc"), "$.comments")
    sentiments = F.transform(comments, lambda r, i: F.coalesce(F.try_element_at(F.col("smap"), i), F.lit(default)))
    return _patched(joined, sentiments)


def score_messages(messages: DataFrame, model: DataFrame) -> tuple:
    """(scored, rejected) for topic messages, each offset once; rejected rows carry a reason."""
    parsed = with_scorable(messages.select("msg_offset", "msg_value"))
    scored = score_nested(parsed.where(F.col("reason").isNull()).select("msg_offset", "doc"), model)
    rejected = parsed.where(F.col("reason").isNotNull()).select("msg_offset", "reason", "msg_value")
    return scored, rejected
