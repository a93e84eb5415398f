"""Crawl-response jobs against plain-Python statements of the same rules."""

import json

import pytest

import brute
from reelmood.plans import crawl as C

SCALES = ["odd", "sf0.01"]


def _ok(status, body):
    if status != 200:
        return None
    o = brute.parse_object(body)
    if o is None or not isinstance(o.get("results"), list):
        return None
    return o


def _load(spark, tables):
    cat = spark.read.parquet(f"{tables}/catalog_pages.parquet").collect()
    rev = spark.read.parquet(f"{tables}/review_pages.parquet").collect()
    return cat, rev


def _latest_catalog(cat):
    best = {}
    for r in cat:
        if not (1950 <= r.release_year <= 2016 and 1 <= r.page <= 999):
            continue
        o = _ok(r.http_status, r.body)
        if o is None:
            continue
        k = (r.release_year, r.page)
        if k not in best or (r.fetched_at, r.response_id) > best[k][0]:
            best[k] = ((r.fetched_at, r.response_id), o)
    return {k: v[1] for k, v in best.items()}


def _latest_reviews(rev):
    best = {}
    for r in rev:
        o = _ok(r.http_status, r.body)
        if o is None:
            continue
        if r.movie_id not in best or (r.fetched_at, r.request_id) > best[r.movie_id][0]:
            best[r.movie_id] = ((r.fetched_at, r.request_id), o)
    return {k: v[1] for k, v in best.items()}


def _int_id(e):
    x = e.get("id") if isinstance(e, dict) else None
    return int(x) if brute.is_whole_int(x) else None


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_and_attach(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    cat, rev = _load(spark, tables)
    pages = _latest_catalog(cat)
    reviews = _latest_reviews(rev)

    def s(e, k):
        return e.get(k) if isinstance(e.get(k), str) else None

    want = {}
    for (y, p), o in pages.items():
        for i, e in enumerate(o["results"]):
            g = e.get("genre_ids")
            g = tuple(int(x) for x in g) if isinstance(g, list) and all(brute.is_whole_int(x) for x in g) else None
            want[(y, p, i)] = (_int_id(e), s(e, "title"), s(e, "release_date"), s(e, "original_language"), g)
    got = {
        (r.release_year, r.page, r.position): (
            r.movie_id, r.title, r.release_date, r.original_language, tuple(r.genre_ids) if r.genre_ids is not None else None
        )
        for r in C.flatten_catalog_pages(spark, tables).collect()
    }
    assert got == want

    want = {}
    for mid, o in reviews.items():
        total = o.get("total_results")
        for i, r in enumerate(o["results"]):
            want[(mid, i)] = tuple(r.get(k) if isinstance(r.get(k), str) else None for k in ("id", "author", "url", "content")) + (
                total if brute.is_whole_int(total) else None,
            )
    got = {
        (r.movie_id, r.position): (r.review_id, r.author, r.url, r.content, r.total_results)
        for r in C.flatten_review_pages(spark, tables).collect()
    }
    assert got == want

    want = {}
    docs = {}
    for (y, p), o in pages.items():
        for i, e in enumerate(o["results"]):
            mid = _int_id(e)
            if mid is not None and mid in reviews:
                want[(y, p, i)] = (mid, len(reviews[mid]["results"]))
                if reviews[mid]["results"]:
                    d = dict(e)
                    d["comments"] = reviews[mid]["results"]
                    docs[(y, p, i)] = (mid, len(reviews[mid]["results"]), d)
    got = {(r.release_year, r.page, r.position): (r.movie_id, r.n_reviews) for r in C.attach_reviews_to_catalog(spark, tables).collect()}
    assert got == want
    got = {
        (r.release_year, r.page, r.position): (r.movie_id, r.n_reviews, json.loads(r.document))
        for r in C.ingest_movies_from_api_responses(spark, tables).collect()
    }
    assert got == docs


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_report_and_missing(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    cat, rev = _load(spark, tables)

    def reason(r):
        if r.http_status is None:
            return "no_answer"
        if r.http_status != 200:
            return "http_error"
        return None if _ok(r.http_status, r.body) else "bad_body"

    want = {("catalog", r.response_id): (r.http_status, reason(r)) for r in cat if reason(r)}
    want.update({("review", r.request_id): (r.http_status, reason(r)) for r in rev if reason(r)})
    got = {(r.source, r.response_id): (r.http_status, r.reason) for r in C.rejected_api_responses(spark, tables).collect()}
    assert got == want

    report = {}
    for r in cat:
        e = report.setdefault(r.release_year, [0, 0])
        e[0] += 1
        e[1] += reason(r) is not None
    latest = {}
    for r in cat:
        o = _ok(r.http_status, r.body)
        if o is None or not (1 <= r.page <= 999):
            continue
        k = (r.release_year, r.page)
        if k not in latest or (r.fetched_at, r.response_id) > latest[k][0]:
            latest[k] = ((r.fetched_at, r.response_id), len(o["results"]))
    want = {}
    for y, (n, f) in report.items():
        pages = [v[1] for k, v in latest.items() if k[0] == y]
        want[y] = (n, f, len(pages), sum(pages), 1950 <= y <= 2016)
    got = {
        r.release_year: (r.n_responses, r.n_failed, r.n_pages, r.n_listings, r.in_range)
        for r in C.catalog_crawl_report(spark, tables).collect()
    }
    assert got == want

    listed = set()
    for r in cat:
        o = _ok(r.http_status, r.body)
        if o is not None and 1950 <= r.release_year <= 2016 and 1 <= r.page <= 999:
            for e in o["results"]:
                x = e.get("id") if isinstance(e, dict) else None
                if brute.is_whole_int(x, -(2**63), 2**63 - 1):
                    listed.add(int(x))
    reviews = _latest_reviews(rev)
    topic = set()
    for r in spark.read.parquet(f"{tables}/movie_messages.parquet").collect():
        o = brute.parse_object(r.msg_value)
        if o is not None and brute.is_whole_int(o.get("id"), -(2**63), 2**63 - 1):
            topic.add(int(o["id"]))
    want = {m: len(reviews[m]["results"]) for m in listed if m in reviews and reviews[m]["results"] and m not in topic}
    got = {r.movie_id: r.n_reviews for r in C.catalog_movies_missing_from_topic(spark, tables).collect()}
    assert got == want
