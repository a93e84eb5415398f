"""Structured Streaming jobs over the movie topics.

Each ``start_*`` function takes a streaming DataFrame of topic messages
(``msg_offset, msg_ts, msg_key, msg_value``), an output folder and a
checkpoint folder, starts the query and returns the ``StreamingQuery``.
Restarting with the same checkpoint resumes where the last run stopped;
outputs are written once per micro-batch id (see ``sinks``), so a replayed
batch adds nothing.

With ``available_now=True`` the query drains everything present at start
and stops (the stop is decided on source offsets, so a backlog of only bad
records ends normally); otherwise it runs in ``every``-spaced micro-batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.functions import jsondoc as J
from reelmood.functions.measures import word_count
from reelmood.operators import aggregates as A
from reelmood.operators import movies as M
from reelmood.operators import scoring as S
from reelmood.sources.topics import publish_to_kafka
from reelmood.streaming import sinks


def _start(writer, checkpoint: str, available_now: bool, every: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def run_id_for(checkpoint: str) -> str:
    """A run id tied to the checkpoint: the same across restarts of one query."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:12]


def start_metric(
    messages: DataFrame,
    metric,
    out: str,
    checkpoint: str,
    order_by: list,
    limit: int | None = None,
    available_now: bool = True,
    every: str = "2 seconds",
    dedupe_within: str | None = None,
) -> StreamingQuery:
    """Running totals of ``metric`` (a function of the movie table, from ``operators.aggregates``).

    Totals live in the state store, so they survive restarts and never count
    a record twice; after each batch the whole sorted series is published as
    a new snapshot. By default every offset seen is remembered, so totals are
    exact however late a copy arrives; ``dedupe_within`` bounds that state
    (see ``operators.movies.valid_movies``).
    """
    result = metric(M.movie_table(messages, dedupe_within))
    w = result.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_writer(out, order_by, limit))
    return _start(w, checkpoint, available_now, every)


def year_series(messages: DataFrame) -> DataFrame:
    """Positive rate by release year, for the live chart."""
    return A.positive_rate_by_year(M.movie_table(messages))


def start_year_chart(messages: DataFrame, out: str, checkpoint: str, max_points: int = 200, **kw) -> StreamingQuery:
    """Publish the year series sorted by year, at most ``max_points`` points, after every batch."""
    series = year_series(messages).select("year", "positive_rate")
    w = series.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_writer(out, ["year"], max_points, ranked=True))
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def start_scoring(
    messages: DataFrame, model: DataFrame, topic_out: str, rejected_out: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Score every review of each raw document and publish the scored documents, unkeyed, to a topic landing.

    The landing has the topic's columns and, beside them, ``n_reviews`` and
    ``n_positive``. A record keeps its offset, so that one published twice
    counts once. Other streams read it through ``sinks.batch_files``. The model
    is loaded once, when the query starts; its size has no limit, since reviews
    meet it in a join. Unscorable records go to ``rejected_out`` with a reason.
    With ``kafka=(bootstrap_servers, topic)`` each batch is first sent to that
    Kafka topic and then committed (at least once: a batch that fails before
    its commit is sent again).
    """
    model = model.cache()
    kafka = kw.get("kafka")

    def write(df: DataFrame, batch_id: int) -> None:
        batch = df.select("msg_offset", "msg_value").repartition("msg_offset").dropDuplicates(["msg_offset"]).persist()
        scored, rejected = S.score_messages(batch, model)
        records = scored.select(
            "msg_offset",
            F.current_timestamp().alias("msg_ts"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("document").alias("msg_value"),
            "n_reviews",
            "n_positive",
        ).persist()
        if kafka and not sinks.is_committed(df.sparkSession, topic_out, batch_id):
            publish_to_kafka(records, kafka[0], kafka[1], "msg_value")
        sinks.write_batch(records, topic_out, batch_id)
        sinks.write_batch(rejected, rejected_out, batch_id)
        records.unpersist()
        batch.unpersist()

    w = messages.writeStream.foreachBatch(write)
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def start_archive(messages: DataFrame, out: str, counts_out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Archive every record of each non-empty batch, and its record count, per batch folder.

    The records are counted while they are written. Only a batch that was written
    by a run that stopped before its count is read again.
    """
    run_id = run_id_for(checkpoint)

    def write(df: DataFrame, batch_id: int) -> None:
        if sinks.is_committed(df.sparkSession, counts_out, batch_id) or df.isEmpty():
            return
        written = Observation()
        rows = df.select("msg_offset", "msg_ts", "msg_value").dropDuplicates(["msg_offset"])
        if sinks.write_batch(rows.observe(written, F.count(F.lit(1)).alias("n_rows")), out, batch_id, skip_empty=False):
            n_rows = written.get["n_rows"]
        else:
            n_rows = sinks.read_batch(df.sparkSession, out, batch_id).count()
        stats = df.sparkSession.createDataFrame(
            [(run_id, batch_id, n_rows)], "run_id string, batch bigint, n_rows bigint"
        ).select("run_id", "batch", F.current_timestamp().alias("ts"), "n_rows")
        sinks.write_batch(stats, counts_out, batch_id, skip_empty=False)

    w = messages.writeStream.foreachBatch(write)
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def read_archive(spark, out: str) -> DataFrame:
    """The archive with one row per record (copies re-delivered in later batches collapse)."""
    return sinks.read_appended(spark, out).drop(sinks.BATCH_COL).dropDuplicates(["msg_offset"])


def start_batch_counts(messages: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Record count of every micro-batch with run id, batch id and time."""
    run_id = run_id_for(checkpoint)

    def write(df: DataFrame, batch_id: int) -> None:
        n = df.count()
        stats = df.sparkSession.createDataFrame([(run_id, batch_id, n)], "run_id string, b bigint, n_records bigint")
        sinks.write_batch(
            stats.select("run_id", F.col("b").alias("batch"), F.current_timestamp().alias("ts"), "n_records"),
            out,
            batch_id,
            skip_empty=False,
        )

    w = messages.writeStream.foreachBatch(write)
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def start_raw_archive(messages: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append each non-null raw value, unchanged, as one JSON text line with its offset.

    Spark's file sink commits files through its own log, so a restart
    neither loses nor repeats entries.
    """
    rows = messages.where(F.col("msg_value").isNotNull()).select("msg_offset", "msg_value")
    w = rows.writeStream.format("json").option("path", out).outputMode("append")
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def start_first_copies(messages: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per distinct value, its first record and copy count, merged batch by batch.

    State is keyed by the SHA-256 digest of the value; update mode emits only
    the values a batch touched, which are written as that batch's folder and
    merged on read.
    """
    keyed = messages.where(F.col("msg_value").isNotNull()).select(
        F.sha2("msg_value", 256).alias("digest"), F.struct("msg_offset", "msg_value").alias("rec")
    )
    agg = keyed.groupBy("digest").agg(F.min("rec").alias("first"), F.count(F.lit(1)).alias("n_copies"))
    rows = agg.select(
        "digest", F.col("first.msg_offset").alias("msg_offset"), F.col("first.msg_value").alias("msg_value"), "n_copies"
    )
    w = rows.writeStream.outputMode("update").foreachBatch(sinks.append_writer(out))
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def read_first_copies(spark, out: str) -> DataFrame:
    return sinks.merged_latest(spark, out, ["digest"]).drop("digest")


def start_latest_movies(messages: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per movie id, the valid scored record with the greatest offset, merged batch by batch."""
    s = F.transform(M.reviews_col("sentiment:int"), lambda r: r["sentiment"])
    recs = M.valid_movies(
        messages,
        *M.pick("movie_id", "title", "release_date"),
        F.size(s).alias("n_reviews"),
        F.aggregate(s, F.lit(0).cast("bigint"), lambda a, x: a + x.cast("bigint")).alias("n_positive"),
        dedupe=False,
    )
    agg = recs.groupBy("movie_id").agg(
        F.max_by(F.struct("msg_offset", "title", "release_date", "n_reviews", "n_positive"), F.col("msg_offset")).alias("r")
    )
    rows = agg.select("movie_id", "r.*")
    w = rows.writeStream.outputMode("update").foreachBatch(sinks.append_writer(out))
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def read_latest_movies(spark, out: str) -> DataFrame:
    return sinks.merged_latest(spark, out, ["movie_id"])


def start_quarantine(messages: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Write non-blank scored records that fail validation, once each, with the reason."""
    rej = M.rejected_messages(messages, scored=True).dropDuplicates(["msg_offset"])
    w = rej.writeStream.outputMode("append").foreachBatch(sinks.append_writer(out))
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def start_analyzed(messages: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Write each valid scored record with its review word count and the analyzed document.

    The document keeps every field and gains ``commentWords``.
    """
    words = F.transform(M.reviews_col("content:string"), lambda r: word_count(r["content"]).cast("bigint"))
    total = F.aggregate(words, F.lit(0).cast("bigint"), lambda a, x: a + x)
    doc_map = F.variant_get(F.col("doc"), "$", "map<string,variant>")
    analyzed = F.to_json(
        F.map_concat(
            F.map_filter(doc_map, lambda k, v: k != "commentWords"),
            F.create_map(F.lit("commentWords"), F.parse_json(total.cast("string"))),
        )
    )
    docs = M.with_documents(messages.select("msg_offset", "msg_value"), scored=True).where("valid")
    rows = docs.select(
        "msg_offset", *M.pick("movie_id"), total.alias("comment_words"), analyzed.alias("document")
    ).dropDuplicates(["msg_offset"])
    w = rows.writeStream.outputMode("append").foreachBatch(sinks.append_writer(out))
    return _start(w, checkpoint, kw.get("available_now", True), kw.get("every", "2 seconds"))


def drain_counts(messages: DataFrame) -> DataFrame:
    """One row of record counts by kind over the distinct records read."""
    recs = J.with_document(messages.select("msg_offset", "msg_value"), "msg_value").select(
        "msg_offset",
        J.is_blank("msg_value").alias("blank"),
        F.col("doc").isNotNull().alias("parsed"),
    ).dropDuplicates(["msg_offset"])
    return recs.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("blank").alias("n_blank"),
        F.count_if(~F.col("blank") & ~F.col("parsed")).alias("n_malformed"),
        F.count_if(~F.col("blank") & F.col("parsed")).alias("n_parsed"),
        F.max("msg_offset").alias("max_offset"),
    )


def start_drain(messages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Consume the backlog present at start, stop, and keep the counts of what was read."""
    w = drain_counts(messages).writeStream.outputMode("complete").foreachBatch(sinks.snapshot_writer(out))
    return _start(w, checkpoint, True, "0 seconds")
