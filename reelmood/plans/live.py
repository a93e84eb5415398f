"""The whole flow from a stored crawl to the live chart: topics between streams that recover on their own.

::

    crawl -> raw topic -> scoring -> scored topic -+-> archive by run and batch
                             |                     +-> totals by release year
                             +-> unscorable        +-> invalid documents

Every stage keeps its own place in the topic that it reads and commits each batch
once. So a flow that stops anywhere goes on from there when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators import aggregates as A
from reelmood.plans.corpus import pinned_model
from reelmood.plans.crawl import movie_documents
from reelmood.plans.streams import FILES_PER_BATCH, job_dir
from reelmood.session import content_key
from reelmood.sources.tables import read_table
from reelmood.sources.topics import as_records, stream_topic
from reelmood.streaming import jobs as JB
from reelmood.streaming import sinks


def publish_crawl(catalog_pages: DataFrame, review_pages: DataFrame, topic: str) -> str:
    """Publish the crawl's movie documents once, whatever fails in between. Returns the folder to stream them from."""
    spark = catalog_pages.sparkSession
    if not sinks.is_committed(spark, topic, 0):
        documents = movie_documents(catalog_pages, review_pages)
        sinks.write_batch(as_records(documents), topic, 0, skip_empty=False)
    return sinks.committed_folder(spark, topic, 0)


def score_crawl(spark: SparkSession, raw: str, model: DataFrame, base: str) -> str:
    """Score what the raw topic holds beyond the last run's place. Returns the pattern to stream the scored topic from."""
    messages = stream_topic(spark, raw, max_files_per_trigger=FILES_PER_BATCH)
    JB.start_scoring(messages, model, f"{base}/scored", f"{base}/unscorable", f"{base}/checkpoints/scoring").awaitTermination()
    return sinks.batch_files(f"{base}/scored")


def follow_scored(spark: SparkSession, scored: str, base: str) -> DataFrame:
    """Archive, total and check what is new in the scored topic, side by side. Returns the totals by release year."""
    messages = lambda: stream_topic(spark, scored, max_files_per_trigger=FILES_PER_BATCH)
    place = lambda stage: f"{base}/checkpoints/{stage}"
    archive = f"{base}/archive/run_id={JB.run_id_for(place('archive'))}"
    started = [
        JB.start_archive(messages(), archive, f"{base}/batch_counts", place("archive")),
        JB.start_quarantine(messages(), f"{base}/invalid", place("invalid")),
        JB.start_metric(messages(), A.positive_rate_by_year, f"{base}/years", place("years"), ["year"]),
    ]
    for query in started:
        query.awaitTermination()
    return sinks.latest_snapshot(spark, f"{base}/years")


def crawl_to_live_year_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Positive share of reviews per release year, from the stored crawl through both topics.

    The flow's folder belongs to the run (see ``plans.streams``) and the contents of
    the crawl, and holds the model that the flow began with. Running it again, in
    this or a later application, adds nothing twice.
    """
    catalog, reviews = read_table(spark, tables, "catalog_pages"), read_table(spark, tables, "review_pages")
    base = f"{job_dir(spark, 'crawl_to_years', tables)}/{content_key(catalog)}-{content_key(reviews)}"
    raw = publish_crawl(catalog, reviews, f"{base}/raw")
    scored = score_crawl(spark, raw, pinned_model(spark, tables, f"{base}/model"), base)
    years = follow_scored(spark, scored, base)
    return years.select("year", "n_positive", "n_reviews", "positive_rate")
