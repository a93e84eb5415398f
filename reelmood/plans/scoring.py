"""Batch re-scoring of the scored topic with the trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators import scoring as S
from reelmood.plans.analytics import scored_topic
from reelmood.plans.corpus import trained_model
from reelmood.session import run_dir


def rescore(messages: DataFrame, model: DataFrame) -> tuple:
    """(scored, rejected) for every record of a topic; copies of a record collapse first.

    Messages are hash-partitioned by offset once; collapsing copies, counting
    each review's terms, summing margins per review and per document and the
    final join back to the documents are all keyed by the offset, so they
    reuse that partitioning instead of shuffling again.
    """
    records = messages.select("msg_offset", "msg_value").repartition("msg_offset").distinct()
    return S.score_messages(records, model)


def rescore_scored_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Scored documents with every review's sentiment replaced by the trained model's label.

    Records that can't be scored are written, with the reason, below the shared folder.
    """
    scored, rejected = rescore(scored_topic(spark, tables), trained_model(spark, tables))
    rejected.write.parquet(f"{run_dir(spark, 'rescore')}/rejected")
    return scored


def agreement_by_language(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Per original language: reviews whose stored sentiment equals the model's label.

    Reviews of valid, de-duplicated scored records are unnested with their
    position, scored relationally (terms joined to the model weights), and
    compared with the stored value; a review without known terms gets the
    intercept's label.
    """
    from pyspark.sql import functions as F

    from reelmood.functions.measures import sentiment_code
    from reelmood.operators import model as ML
    from reelmood.operators import movies as M
    from reelmood.operators import text as TX

    recs = M.valid_movies(
        messages, *M.pick("original_language"), M.reviews_col("content:string,sentiment:int").alias("reviews")
    )
    reviews = recs.select("msg_offset", "original_language", F.posexplode("reviews").alias("position", "r")).select(
        "msg_offset", "original_language", "position", F.col("r.content").alias("text"), F.col("r.sentiment").alias("stored")
    )
    keys = ["msg_offset", "position"]
    scored = ML.score_documents(reviews, TX.term_counts(reviews, keys), model, keys)
    new = sentiment_code("label")
    joined = reviews.select(*keys, "original_language", "stored").join(scored.select(*keys, new.alias("new")), keys)
    return (
        joined.groupBy("original_language")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("stored") == F.col("new")).alias("n_agree"))
        .select("original_language", "n_reviews", "n_agree", (F.col("n_agree") / F.col("n_reviews")).alias("agreement"))
    )


def rescore_agreement_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """How often the trained model agrees with the stored sentiment, per original language."""
    return agreement_by_language(scored_topic(spark, tables), trained_model(spark, tables))
