"""Carrying a crawl on: remaining requests and published changes, against plain Python."""

import json

import brute
import pytest
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J
from reelmood.plans import recrawl
from reelmood.sources.tables import read_table


def _whole(x):
    return brute.is_whole_int(x, -(2**63), 2**63 - 1)


def _answers(spark, tables, name):
    """(row, parsed body or None when the answer is not usable) of every stored response."""
    out = []
    for r in read_table(spark, tables, name).collect():
        body = brute.parse_object(r.body) if r.http_status == 200 else None
        out.append((r, body if body and isinstance(body.get("results"), list) else None))
    return out


def _latest(answers, key, id_name):
    best = {}
    for r, body in answers:
        if body is not None and (key(r) not in best or (r.fetched_at, r[id_name]) > best[key(r)][0]):
            best[key(r)] = ((r.fetched_at, r[id_name]), body)
    return best


def _crawl(spark, tables):
    catalog = [(r, b) for r, b in _answers(spark, tables, "catalog_pages") if 1950 <= r.release_year <= 2016 and 1 <= r.page <= 999]
    reviews = _answers(spark, tables, "review_pages")
    page = lambda r: (r.release_year, r.page)
    return catalog, reviews, _latest(catalog, page, "response_id"), _latest(reviews, lambda r: r.movie_id, "request_id")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_remaining_requests(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    catalog, reviews, pages, known = _crawl(spark, tables)
    want = {}
    for year in range(1950, 2017):
        told = [int(b["total_pages"]) for r, b in catalog if r.release_year == year and b and _whole(b.get("total_pages"))]
        for page in range(1, max(1, min(999, max(told, default=1))) + 1):
            if (year, page) not in pages:
                want["catalog", year, page, None] = [(r.fetched_at, r.response_id, r.http_status) for r, _ in catalog if (r.release_year, r.page) == (year, page)]
    for movie in {int(e["id"]) for _, b in pages.values() for e in b["results"] if isinstance(e, dict) and _whole(e.get("id"))} - set(known):
        want["reviews", None, None, movie] = [(r.fetched_at, r.request_id, r.http_status) for r, _ in reviews if r.movie_id == movie]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in recrawl.remaining_crawl_requests(spark, tables).collect()}
    assert got == {k: (len(v), max(v, key=lambda a: a[:2])[2] if v else None) for k, v in want.items()}


def test_years_without_answers_need_their_first_page(spark, data_root):
    tables = f"{data_root}/sf0.001"
    none = [read_table(spark, tables, t).limit(0) for t in ("catalog_pages", "review_pages")]
    got = recrawl.remaining_requests(*none).collect()
    assert sorted(r.release_year for r in got) == list(range(1950, 2017)) and {(r.page, r.n_attempts) for r in got} == {(1, 0)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_only_changes_are_published_and_only_once(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    _, _, pages, known = _crawl(spark, tables)
    entries = {}
    for at, body in pages.values():
        for i, e in enumerate(body["results"]):
            if isinstance(e, dict) and _whole(e.get("id")):
                entries.setdefault(int(e["id"]), []).append(((*at, -i), e))
    last = {}
    for r in read_table(spark, tables, "movie_messages").collect():
        doc = brute.parse_object(r.msg_value)
        if doc and _whole(doc.get("id")) and r.msg_offset > last.get(int(doc["id"]), (-1,))[0]:
            last[int(doc["id"])] = (r.msg_offset, doc)
    want = {}
    for movie, found in entries.items():
        comments = known[movie][1]["results"] if movie in known else []
        doc = max(found, key=lambda f: f[0])[1] | {"comments": comments}
        if comments and last.get(movie, (None, None))[1] != doc:
            want[movie] = ("changed" if movie in last else "new", last.get(movie, (None,))[0], len(comments), doc)
    got = {r.movie_id: (r.change, r.last_offset, r.n_reviews, json.loads(r.document)) for r in recrawl.publish_crawl_changes(spark, tables).collect()}
    assert want and got == want
    assert recrawl.publish_crawl_changes(spark, tables).count() == 0


def test_equal_documents_have_one_canonical_form(spark):
    same = [
        '{"a": [1e7, 0.00001, 0, 100, -250.5, "1e2,\\u00e9\\\\"], "b": {"x": null, "y": "\\"1.0E7,"}}',
        '{"b":{"y":"\\"1.0E7,","x":null},"a":[10000000,1E-5,-0.0e0,1.0e2,-2.505e2,"1e2,é\\\\"]}',
    ]
    other = ['{"a": 1}', '{"a": 1.5}', '{"a": "1"}', '{"a": 1, "b": null}', '{"a": [1, 2]}', '{"a": [2, 1]}', '{"a": 1e1}', '{"a": -1}']
    rows = spark.createDataFrame([(t,) for t in [*same, *other]], "t string")
    forms = [r[0] for r in J.with_document(rows, "t").select(J.canonical(F.col("doc"))).collect()]
    assert forms[0] == forms[1] and len(set(forms)) == 1 + len(other)
