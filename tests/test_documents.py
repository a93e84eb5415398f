"""The document rules on hand-made edge cases, and the raw-topic jobs against Python."""

import json

import pytest

import brute
from reelmood.operators import movies as M
from reelmood.plans import topics as T

BASE = {
    "backdrop_path": None, "adult": False, "vote_count": 3, "genre_ids": [18], "id": 7,
    "release_date": "2016-09-29", "original_language": "en", "popularity": 1.5, "original_title": "x",
    "title": "x", "overview": "o", "video": False, "vote_average": 6.0,
    "comments": [{"author": "a", "url": "u", "id": "r1", "content": "good", "sentiment": 1}],
}


def _with(**changes):
    d = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()

# Made-up message values covering each rule; expected (scored outcome, raw outcome).
CASES = [
    (_with(), None, None),
    (_with(poster_path=_DROP), None, None),
    (_with(poster_path=None, comments=[], genre_ids=[]), None, None),
    (_with(extra_field={"nested": [1, 2]}), None, None),
    (_with(comments=[{"author": "a", "url": "u", "id": "r", "content": "c", "sentiment": 0, "lang": "x"}]), None, None),
    (_with(title=_DROP), "schema", "schema"),
    (_with(title=None), "schema", "schema"),
    (_with(title=5), "schema", "schema"),
    (_with(id="7"), "schema", "schema"),
    (_with(id=1.5), "schema", "schema"),
    (_with(id=2147483648), "schema", "schema"),
    (_with(id=5.0), None, None),
    (_with(id=1e-30), "schema", "schema"),
    (_with(vote_count=None), "schema", "schema"),
    (_with(adult="false"), "schema", "schema"),
    (_with(popularity="1"), "schema", "schema"),
    (_with(genre_ids=[18, "28"]), "schema", "schema"),
    (_with(genre_ids=[18, None]), "schema", "schema"),
    (_with(comments=[{"author": "a", "url": "u", "id": "r1", "content": "good"}]), "schema", None),
    (_with(comments=[{"author": "a", "url": "u", "id": "r1", "content": "good", "sentiment": None}]), "schema", None),
    (_with(comments=[{"author": "a", "url": "u", "id": "r1", "content": 5, "sentiment": 1}]), "schema", "schema"),
    (_with(comments="none"), "schema", "schema"),
    (_with()[:40], "malformed", "malformed"),
    (_with().replace('"', "'"), "malformed", "malformed"),
    ("[" + _with() + "]", "malformed", "malformed"),
    ('{"id": 1, ' + _with()[1:], "malformed", "malformed"),
    (_with() + " trailing", "malformed", "malformed"),
    (_with() + "}", "malformed", "malformed"),
    (_with() + ",{}", "malformed", "malformed"),
    ("  \r\n" + _with() + "\n", None, None),
    ("\t" + _with(), None, None),
    ("{}", "schema", "schema"),
    ("\t", "malformed", "malformed"),
]


@pytest.mark.parametrize("scored", [True, False])
def test_rule_cases(spark, scored):
    rows = [(i, v) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_offset bigint, msg_value string")
    got = {r.msg_offset: r.reason for r in M.with_documents(df, scored=scored).collect()}
    want = {i: (s if scored else r) for i, (_, s, r) in enumerate(CASES)}
    assert got == want
    for i, (v, s, r) in enumerate(CASES):
        o = brute.parse_object(v)
        expected = s if scored else r
        py = None if brute.is_valid_movie(o, scored) else ("malformed" if o is None else "schema")
        assert py == expected, (i, v)


def test_no_digit_of_a_whole_number_is_rounded_away(spark):
    values = {"5.0000000000000000000001": "schema", "5.0000000000000000000000": None, "-3": None, "1e3": None}
    rows = [(v, _with().replace('"id": 7', f'"id": {v}')) for v in values]
    df = spark.createDataFrame(rows, "msg_offset string, msg_value string")
    assert {r.msg_offset: r.reason for r in M.with_documents(df, scored=True).collect()} == values


def test_blank_values(spark):
    rows = [(0, None), (1, ""), (2, " \r\n "), (3, "\t"), (4, "x")]
    df = spark.createDataFrame(rows, "msg_offset bigint, msg_value string")
    got = [r.msg_offset for r in T.nonblank(df).collect()]
    assert got == [3, 4]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_raw_topic_jobs_match_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = [(r.msg_offset, r.msg_value, r.msg_ts) for r in spark.read.parquet(f"{tables}/movie_messages.parquet").collect()]

    assert {r.msg_offset for r in T.nonblank_messages(spark, tables).collect()} == {
        o for o, v, _ in rows if not brute.is_blank(v)
    }

    want = {}
    for off, v, _ in rows:
        if brute.is_blank(v):
            continue
        o = brute.parse_object(v)
        ok = brute.is_valid_movie(o, scored=False)
        want[off] = (ok, None if ok else ("malformed" if o is None else "schema"), o["id"] if ok else None)
    got = {r.msg_offset: (r.valid, r.reason, r.movie_id) for r in T.validate_raw_movies(spark, tables).collect()}
    assert got == want

    reviewed = {off: (id_, n) for off, (ok, _, id_) in want.items() if ok for n in [len(brute.parse_object(dict((o, v) for o, v, _ in rows)[off])["comments"])] if n > 0}
    got = {r.msg_offset: (r.movie_id, r.n_reviews) for r in T.reviewed_movies(spark, tables).collect()}
    assert got == reviewed

    by_id = {}
    for off, v, ts in rows:
        o = brute.parse_object(v)
        if o is not None and brute.is_whole_int(o.get("id"), -(2**63), 2**63 - 1):
            by_id.setdefault(int(o["id"]), []).append((v, ts))
    want = {
        k: (len(vs), len({v for v, _ in vs}), min(t for _, t in vs), max(t for _, t in vs))
        for k, vs in by_id.items()
        if len(vs) >= 2
    }
    got = {
        r.movie_id: (r.n_records, r.n_distinct_values, r.first_ts, r.last_ts)
        for r in T.republished_documents(spark, tables).collect()
    }
    assert got == want

    firsts = {}
    for off, v, _ in sorted(rows, key=lambda t: t[0]):
        if v is None:
            continue
        f = firsts.setdefault(v, [off, 0])
        f[1] += 1
    got = {r.msg_value: (r.msg_offset, r.n_copies) for r in T.first_copies(spark.read.parquet(f"{tables}/movie_messages.parquet")).collect()}
    assert got == {v: tuple(x) for v, x in firsts.items()}
