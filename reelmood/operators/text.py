"""Sublinear TF-IDF features as long tables ``(doc_id, term, value)``.

Terms are maximal runs of two or more Unicode letters, digits or underscores
in the lower-cased text. The vocabulary keeps terms whose document frequency
lies in ``[min_df, max_df * N]``; ``idf = ln((1 + N) / (1 + df)) + 1``; a
term's value is ``(1 + ln tf) * idf`` divided by the document's Euclidean
norm over vocabulary terms.

Everything stays relational: counting is a grouped aggregate, the
vocabulary is a table, and features meet the vocabulary in a join. Adaptive
execution broadcasts a vocabulary of few bytes, and otherwise splits the rows
of the most common terms among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text: Column | str) -> Column:
    """ARRAY<STRING> of the terms of a text, in order, repeats kept."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(TERM_PATTERN), 0)


def term_counts(docs: DataFrame, keys: list | None = None, text: str = "text") -> DataFrame:
    """One row per document and term occurring in it: ``*keys, term, tf``.

    A document's rows all come from one input row, so the map-side partial
    aggregate already counts each document completely before the shuffle.
    """
    keys = keys or ["doc_id"]
    return (
        docs.select(*keys, F.explode(terms(text)).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def fit_vocabulary(train_counts: DataFrame, n_docs: int, min_df: int = 3, max_df: float = 0.95) -> DataFrame:
    """``term, df, idf`` over training term counts; ``n_docs`` counts all training documents."""
    df = train_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    kept = df.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    idf = F.log((F.lit(1.0 + n_docs)) / (F.col("df") + 1.0)) + 1.0
    return kept.select("term", "df", idf.alias("idf"))


def sublinear_weight(tf: Column | str, idf: Column | str) -> Column:
    tf = F.col(tf) if isinstance(tf, str) else tf
    idf = F.col(idf) if isinstance(idf, str) else idf
    return (F.log(tf.cast("double")) + 1.0) * idf


def tfidf(counts: DataFrame, vocabulary: DataFrame, keys: list | None = None) -> DataFrame:
    """L2-normalised sublinear TF-IDF values ``*keys, term, x`` over vocabulary terms.

    The norm is a window sum over the document's own rows (one shuffle by
    document; a document's rows are bounded by its length). Documents with no
    vocabulary term have no rows.
    """
    keys = keys or ["doc_id"]
    raw = counts.join(vocabulary.select("term", "idf"), "term", "inner").select(
        *keys, "term", sublinear_weight("tf", "idf").alias("w")
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, "term", (F.col("w") / norm).alias("x"))
