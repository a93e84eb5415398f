"""The flow from crawl to chart: right totals, also when it stops at any stage or goes on in another application."""

import os
import subprocess
import sys
from collections import Counter

import brute
import pytest
from test_recrawl import _crawl

from reelmood.operators import model as ML
from reelmood.operators import text as TX
from reelmood.plans import corpus, live
from reelmood.plans.streams import job_dir
from reelmood.session import shared_dir
from reelmood.sources.tables import read_table
from reelmood.streaming import sinks


@pytest.fixture()
def named_run(spark):
    spark.conf.set("spark.reelmood.run", f"test-{os.getpid()}")
    yield
    spark.conf.unset("spark.reelmood.run")


def _reviews(spark, tables):
    """Year and content of the reviews in all valid documents, a movie as often as it is listed."""
    _, _, pages, known = _crawl(spark, tables)
    out = []
    for _, body in pages.values():
        for entry in body["results"]:
            if isinstance(entry, dict) and brute.is_whole_int(entry.get("id")) and int(entry["id"]) in known:
                doc = entry | {"comments": known[int(entry["id"])][1]["results"]}
                if brute.is_valid_movie(doc, scored=False) and len(doc["release_date"]) >= 4:
                    out += [(doc["release_date"][:4], r["content"]) for r in doc["comments"]]
    return out


def test_a_second_application_ends_a_stopped_flow_with_the_first_ones_model(spark, data_root, named_run):
    tables = f"{data_root}/sf0.01"
    # The first application publishes the crawl, scores it and stops before any total.
    catalog, reviews = read_table(spark, tables, "catalog_pages"), read_table(spark, tables, "review_pages")
    base = f"{job_dir(spark, 'crawl_to_years', tables)}/{live.content_key(catalog)}-{live.content_key(reviews)}"
    model = corpus.pinned_model(spark, tables, f"{base}/model")
    live.score_crawl(spark, live.publish_crawl(catalog, reviews, f"{base}/raw"), model, base)

    code = f"""
from reelmood.plans import live
from reelmood.session import local_session
spark = local_session("second")
for _ in range(2):
    print([tuple(r) for r in live.crawl_to_live_year_rates(spark, {tables!r}).collect()])
"""
    settings = {"spark.checkpoint.dir": shared_dir(spark), "spark.reelmood.run": spark.conf.get("spark.reelmood.run")}
    submit = " ".join(f"--conf {k}={v}" for k, v in settings.items())
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit} pyspark-shell", "PYTHONPATH": os.path.dirname(os.path.dirname(__file__))}
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    first, second = done.stdout.strip().splitlines()[-2:]
    assert sorted(eval(first)) == sorted(eval(second))

    texts = _reviews(spark, tables)
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id bigint, text string")
    labels = {r.doc_id: r.label == "positive" for r in ML.score_documents(rows, TX.term_counts(rows), model).collect()}
    total = Counter(y for y, _ in texts)
    positive = Counter(y for i, (y, _) in enumerate(texts) if labels[i])
    assert sorted(eval(first)) == [(y, positive[y], n, positive[y] / n) for y, n in sorted(total.items())]
    archived = sinks.read_appended(spark, f"{base}/batch_counts").agg({"n_rows": "sum"}).first()[0]
    assert archived == sinks.read_appended(spark, f"{base}/scored").count()
