"""Queries added beyond the original pipeline's metrics, checked against other jobs and Python."""

import json

import brute
from reelmood.plans import analytics as P
from reelmood.plans import crawl as C
from reelmood.plans import scoring as SC
from reelmood.plans import streams as ST
from reelmood.plans.corpus import trained_model
from test_crawl import _latest_reviews


def test_stream_language_year_equals_batch(spark, data_root):
    tables = f"{data_root}/odd"
    cols = ["original_language", "year", "n_positive", "n_reviews", "positive_rate"]
    stream = sorted(tuple(r) for r in ST.stream_positive_rate_by_language_year(spark, tables).select(*cols).collect())
    batch = sorted(tuple(r) for r in P.positive_rate_by_language_year(spark, tables).select(*cols).collect())
    assert stream == batch


def test_review_page_coverage(spark, data_root):
    tables = f"{data_root}/odd"
    rev = spark.read.parquet(f"{tables}/review_pages.parquet").collect()
    want = {}
    for mid, o in _latest_reviews(rev).items():
        total = o.get("total_results") if brute.is_whole_int(o.get("total_results")) else None
        n = len(o["results"])
        want[mid] = (n, total, None if total is None else max(total - n, 0))
    got = {r.movie_id: (r.n_fetched, r.total_results, r.n_missing) for r in C.review_page_coverage(spark, tables).collect()}
    assert got == want


def test_agreement_matches_the_document_scorer(spark, data_root):
    tables = f"{data_root}/sf0.01"
    model = trained_model(spark, tables)
    rescored = {r.msg_offset: json.loads(r.document) for r in SC.rescore_scored_messages(spark, tables).collect()}
    rows = [(r.msg_offset, r.msg_value) for r in spark.read.parquet(f"{tables}/scored_messages.parquet").collect()]
    want = {}
    for off, o in brute.valid_docs(rows):
        n, agree = want.get(o["original_language"], (0, 0))
        for old, new in zip(o["comments"], rescored[off]["comments"]):
            n, agree = n + 1, agree + (old["sentiment"] == new["sentiment"])
        want[o["original_language"]] = (n, agree)
    got = {r.original_language: (r.n_reviews, r.n_agree) for r in SC.agreement_by_language(
        spark.read.parquet(f"{tables}/scored_messages.parquet"), model).collect()}
    assert got == {k: v for k, v in want.items() if v[0] > 0}


def test_review_authors_across_languages(spark, data_root):
    from collections import Counter, defaultdict

    tables = f"{data_root}/sf0.1"
    rows = [(r.msg_offset, r.msg_value) for r in spark.read.parquet(f"{tables}/scored_messages.parquet").collect()]
    per = defaultdict(Counter)
    for _, o in brute.valid_docs(rows):
        for r in o["comments"]:
            per[r["author"]][o["original_language"]] += 1
    want = {a: (len(c), sum(c.values()), sorted(c.items())) for a, c in per.items() if len(c) >= 2}
    assert want
    got = {
        r.author: (r.n_languages, r.n_reviews, [(x.original_language, x.n_reviews) for x in r.languages])
        for r in P.review_authors_across_languages(spark, tables).collect()
    }
    assert got == want


def test_catalog_listing_changes(spark, data_root):
    from collections import defaultdict

    tables = f"{data_root}/odd"
    fetches, versions = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{tables}/catalog_pages.parquet").collect():
        if not (1950 <= r.release_year <= 2016 and 1 <= r.page <= 999) or r.http_status != 200:
            continue
        o = brute.parse_object(r.body)
        if o is None or not isinstance(o.get("results"), list):
            continue
        for e in o["results"]:
            x = e.get("id") if isinstance(e, dict) else None
            if brute.is_whole_int(x, -(2**63), 2**63 - 1):
                k = (r.release_year, r.page, int(x))
                fetches[k].add(r.response_id)
                versions[k].add(json.dumps(e, sort_keys=True))
    want = {k: (len(fetches[k]), len(v)) for k, v in versions.items() if len(v) >= 2}
    got = {(r.release_year, r.page, r.movie_id): (r.n_fetches, r.n_versions) for r in C.catalog_listing_changes(spark, tables).collect()}
    assert got == want


def test_listing_changes_on_made_up_pages(spark):
    import datetime

    # Made-up catalog answers: page (2000, 1) fetched twice, movie 7 renamed in between.
    t = datetime.datetime(2026, 3, 1)
    def body(title):
        return json.dumps({"page": 1, "results": [{"id": 7, "title": title}, {"id": 8, "title": "same"}]})
    rows = [
        (1, 2000, 1, t, 200, body("old")),
        (2, 2000, 1, t + datetime.timedelta(days=1), 200, body("new")),
        (3, 2000, 1, t + datetime.timedelta(days=2), 502, "<html>"),
        (4, 1949, 1, t, 200, body("other")),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, release_year int, page int, fetched_at timestamp, http_status int, body string")
    got = [(r.release_year, r.page, r.movie_id, r.n_fetches, r.n_versions) for r in C.listing_changes(df).collect()]
    assert got == [(2000, 1, 7, 2, 2)]


def test_review_sentiment_by_release_decade(spark, data_root):
    from collections import defaultdict

    tables = f"{data_root}/sf0.1"
    rows = [(r.msg_offset, r.msg_value) for r in spark.read.parquet(f"{tables}/scored_messages.parquet").collect()]
    rates = defaultdict(lambda: [0, 0])
    for _, o in brute.valid_docs(rows):
        d = o["release_date"]
        if len(d) >= 4 and o["comments"]:
            key = d[:3] + "0"
            rates[key][0] += sum(r["sentiment"] for r in o["comments"])
            rates[key][1] += len(o["comments"])
    want = {k: (p, n, p / n) for k, (p, n) in rates.items()}
    got = {r.decade: (r.n_positive, r.n_reviews, r.positive_rate) for r in P.review_sentiment_by_release_decade(spark, tables).collect()}
    assert got == want and want
