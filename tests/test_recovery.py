"""Streams and landings after a failure, over tables of many files, and without valid rows."""

import os

import pytest
from pyspark.sql import functions as F

from reelmood.plans import analytics, streams
from reelmood.sources import topics
from reelmood.streaming import jobs, sinks


def test_stream_reads_a_table_of_many_files(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/scored_messages.parquet").repartition(3).write.parquet(f"{scratch}/scored_messages.parquet")
    got = {tuple(r) for r in streams.stream_movies_by_language(spark, scratch).collect()}
    assert got and got == {tuple(r) for r in analytics.movies_by_language(spark, scratch).collect()}


def test_streamed_decades_equal_the_batch_answer(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = {r.decade: (r.n_positive, r.n_reviews) for r in streams.stream_positive_rate_by_decade(spark, tables).collect()}
    assert got and got == {r.decade: (r.n_positive, r.n_reviews) for r in analytics.review_sentiment_by_release_decade(spark, tables).collect()}


def test_invalid_records_alone_give_an_empty_stream_result(spark, scratch):
    rows = spark.createDataFrame([(1, None, None, "{")], topics.TOPIC_SCHEMA)
    rows.write.parquet(f"{scratch}/scored_messages.parquet")
    assert streams.stream_analyzed_movies(spark, scratch).count() == 0


def test_archive_count_is_written_after_a_crash_between_both(spark, scratch):
    rows = spark.createDataFrame([(1, None, None, "a"), (2, None, None, "b")], topics.TOPIC_SCHEMA)
    rows.coalesce(1).write.parquet(f"{scratch}/topic")
    archived = rows.select("msg_offset", "msg_ts", "msg_value")
    sinks.write_batch(archived, f"{scratch}/archive", 0)  # what a crashed run left: the batch, but no count
    jobs.start_archive(topics.stream_topic(spark, f"{scratch}/topic"), f"{scratch}/archive", f"{scratch}/counts", f"{scratch}/check").awaitTermination()
    assert [r["n_rows"] for r in sinks.read_appended(spark, f"{scratch}/counts").collect()] == [2]
    assert jobs.read_archive(spark, f"{scratch}/archive").count() == 2


def test_archive_counts_each_batch_while_writing_it(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "read_batch", None)  # no batch is read again
    for batch in ([1, 2, 2], [3, 4, 5, 6]):
        rows = spark.createDataFrame([(n, None, None, f"{n}") for n in batch], topics.TOPIC_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = topics.stream_topic(spark, f"{scratch}/topic")
        jobs.start_archive(stream, f"{scratch}/archive", f"{scratch}/counts", f"{scratch}/check").awaitTermination()
    counts = sinks.read_appended(spark, f"{scratch}/counts").orderBy("batch").collect()
    assert [(r["batch"], r["n_rows"]) for r in counts] == [(0, 2), (1, 4)]


def test_batch_counts_add_up_to_the_topic(spark, data_root):
    tables = f"{data_root}/sf0.001"
    counts = streams.stream_batch_counts(spark, tables).collect()
    assert sum(r["n_records"] for r in counts) == spark.read.parquet(f"{tables}/scored_messages.parquet").count()
    assert len({(r["run_id"], r["batch_id"]) for r in counts}) == len(counts)


def test_a_landing_that_cannot_be_read_keeps_its_offsets(spark, scratch):
    with open(f"{scratch}/part.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception, match="part.parquet|Parquet|parquet"):
        topics.publish_to_landing(spark.range(1).select(F.lit("x").alias("document")), scratch)


def test_a_replaced_table_gives_new_results(spark, data_root, scratch):
    table = spark.read.parquet(f"{data_root}/sf0.001/scored_messages.parquet")
    path = f"{scratch}/scored_messages.parquet"
    table.limit(5).toPandas().to_parquet(path)
    before = analytics.validate_scored_movies(spark, scratch).count()
    table.toPandas().to_parquet(path)
    spark.catalog.refreshByPath(path)
    assert analytics.validate_scored_movies(spark, scratch).count() > before


def test_a_named_run_continues_in_the_next_application(spark, data_root):
    spark.conf.set("spark.reelmood.run", "nightly")
    try:
        assert spark.sparkContext.applicationId not in streams.job_dir(spark, "archive", data_root)
    finally:
        spark.conf.unset("spark.reelmood.run")


def test_few_snapshots_stay_after_many_batches(spark, scratch):
    write = sinks.snapshot_writer(scratch, ["n"])
    for batch in range(6):
        write(spark.range(batch + 1).toDF("n"), batch)
    assert sorted(sinks.committed_attempts(spark, scratch)) == [3, 4, 5]
    assert sorted(n for n in os.listdir(scratch) if n.startswith("batch_id")) == ["batch_id=3", "batch_id=4", "batch_id=5"]
    assert sinks.latest_snapshot(spark, scratch).count() == 6
