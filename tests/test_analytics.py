"""Scored-topic analytics checked against plain-Python statements of each metric."""

import json
from collections import Counter, defaultdict

import pytest

import brute
from reelmood.functions.measures import release_month, release_year
from reelmood.operators import aggregates as A
from reelmood.operators import movies as M
from reelmood.plans import analytics as P

SCALES = ["odd", "sf0.01"]


def _rows(spark, root, scale):
    df = spark.read.parquet(f"{root}/{scale}/scored_messages.parquet")
    return [(r.msg_offset, r.msg_value) for r in df.select("msg_offset", "msg_value").collect()]


def _year(d):
    return d[:4] if len(d) >= 4 else None


def _month(d):
    return d[5:7] if len(d) >= 7 else None


def _as_dict(df, keys, vals):
    out = {}
    for r in df.collect():
        k = tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in keys)
        out[k] = tuple(r[c] for c in vals)
    return out


def _rates(groups):
    return {k: (p, n, p / n) for k, (p, n) in groups.items() if n > 0}


@pytest.mark.parametrize("scale", SCALES)
def test_counts_and_rates_match_python(spark, data_root, scale):
    docs = brute.valid_docs(_rows(spark, data_root, scale))
    tables = f"{data_root}/{scale}"

    lang = Counter((o["original_language"],) for _, o in docs)
    assert _as_dict(P.movies_by_language(spark, tables), ["original_language"], ["n_movies"]) == {
        k: (v,) for k, v in lang.items()
    }

    sent = Counter((r["sentiment"],) for _, o in docs for r in o["comments"])
    assert _as_dict(P.reviews_by_sentiment(spark, tables), ["sentiment"], ["n_reviews"]) == {k: (v,) for k, v in sent.items()}

    by_month = Counter()
    rate_month, rate_year, rate_list, rate_genre, rate_lang_year = (defaultdict(lambda: [0, 0]) for _ in range(5))
    for _, o in docs:
        s = [r["sentiment"] for r in o["comments"]]
        m, y = _month(o["release_date"]), _year(o["release_date"])
        for key, table in (((m,), rate_month), ((y,), rate_year), ((o["original_language"], y), rate_lang_year)):
            if key[-1] is not None:
                table[key][0] += sum(s)
                table[key][1] += len(s)
        if m is not None:
            by_month[(m,)] += len(s)
        rate_list[(tuple(o["genre_ids"]),)][0] += sum(s)
        rate_list[(tuple(o["genre_ids"]),)][1] += len(s)
        for g in o["genre_ids"]:
            rate_genre[(g,)][0] += sum(s)
            rate_genre[(g,)][1] += len(s)
    assert _as_dict(P.reviews_by_month(spark, tables), ["month"], ["n_reviews"]) == {
        k: (v,) for k, v in by_month.items() if v > 0
    }
    cols = ["n_positive", "n_reviews", "positive_rate"]
    assert _as_dict(P.positive_rate_by_month(spark, tables), ["month"], cols) == _rates(rate_month)
    assert _as_dict(P.positive_rate_by_year(spark, tables), ["year"], cols) == _rates(rate_year)
    assert _as_dict(P.positive_rate_by_genre_list(spark, tables), ["genre_ids"], cols) == _rates(rate_list)
    assert _as_dict(P.positive_rate_by_genre(spark, tables), ["genre_id"], cols) == _rates(rate_genre)
    assert _as_dict(P.positive_rate_by_language_year(spark, tables), ["original_language", "year"], cols) == _rates(
        rate_lang_year
    )

    pairs = Counter((g,) for _, o in docs for g in o["genre_ids"])
    assert _as_dict(P.movies_by_genre_id(spark, tables), ["genre_id"], ["n_movies"]) == {k: (v,) for k, v in pairs.items()}
    names = {r.genre_id: r.genre_name for r in spark.read.parquet(f"{tables}/genre_names.parquet").collect()}
    named = Counter()
    for (g,), n in pairs.items():
        if g in names:
            named[(names[g],)] += n
    assert _as_dict(P.movies_by_genre_name(spark, tables), ["genre_name"], ["n_movies"]) == {k: (v,) for k, v in named.items()}

    sl = Counter((o["original_language"], r["sentiment"]) for _, o in docs for r in o["comments"])
    assert _as_dict(P.sentiment_by_language(spark, tables), ["original_language", "sentiment"], ["n_reviews"]) == {
        k: (v,) for k, v in sl.items()
    }


@pytest.mark.parametrize("scale", SCALES)
def test_record_level_outputs_match_python(spark, data_root, scale):
    rows = _rows(spark, data_root, scale)
    docs = brute.valid_docs(rows)
    tables = f"{data_root}/{scale}"

    words = {(off,): (o["id"], sum(brute.word_count(r["content"]) for r in o["comments"])) for off, o in docs}
    assert _as_dict(P.analyzed_movie_word_counts(spark, tables), ["msg_offset"], ["movie_id", "comment_words"]) == words

    flat = {
        (off,): (o["id"], o["title"], o["release_date"], o["original_language"], len(o["comments"]), len(o["genre_ids"]))
        for off, o in docs
    }
    got = _as_dict(
        P.validate_scored_movies(spark, tables),
        ["msg_offset"],
        ["movie_id", "title", "release_date", "original_language", "n_reviews", "n_genres"],
    )
    assert got == flat

    reviews = {
        (off, i): (o["id"], r["id"], r["author"], r["sentiment"], o["release_date"])
        for off, o in docs
        for i, r in enumerate(o["comments"])
    }
    got = _as_dict(
        P.explode_reviews(spark, tables), ["msg_offset", "position"], ["movie_id", "review_id", "author", "sentiment", "release_date"]
    )
    assert got == reviews

    genres = {(off, i): (g,) for off, o in docs for i, g in enumerate(o["genre_ids"])}
    assert _as_dict(P.explode_genres(spark, tables), ["msg_offset", "position"], ["genre_id"]) == genres

    periods = {(off,): (o["release_date"], _year(o["release_date"]), _month(o["release_date"])) for off, o in docs}
    assert _as_dict(P.movie_release_periods(spark, tables), ["msg_offset"], ["release_date", "year", "month"]) == periods

    rejected = {}
    for off, val in brute.records(rows):
        if brute.is_blank(val):
            continue
        o = brute.parse_object(val)
        if not brute.is_valid_movie(o, True):
            rejected[(off,)] = ("malformed" if o is None else "schema",)
    assert _as_dict(P.rejected_scored_messages(spark, tables), ["msg_offset"], ["reason"]) == rejected


@pytest.mark.parametrize("scale", SCALES)
def test_review_statistics_match_python(spark, data_root, scale):
    docs = brute.valid_docs(_rows(spark, data_root, scale))
    tables = f"{data_root}/{scale}"

    per = defaultdict(list)
    for _, o in docs:
        for r in o["comments"]:
            per[r["sentiment"]].append(r)
    lengths = {
        (s,): (len(rs), sum(brute.word_count(r["content"]) for r in rs)) for s, rs in per.items()
    }
    got = _as_dict(P.review_length_by_sentiment(spark, tables), ["sentiment"], ["n_reviews", "total_words", "avg_words"])
    assert {k: v[:2] for k, v in got.items()} == lengths
    assert all(abs(v[2] - v[1] / v[0]) < 1e-12 for v in got.values())

    q = _as_dict(P.approx_review_length_quantiles(spark, tables), ["sentiment"], ["n_reviews", "p50", "p90"])
    for (s,), (n, p50, p90) in q.items():
        lens = sorted(len(r["content"]) for r in per[s])
        assert n == len(lens)
        for p, got_q in ((0.5, p50), (0.9, p90)):
            exact = lens[max(0, -(-int(p * len(lens) * 1000) // 1000) - 1)]
            assert abs(got_q - exact) <= 0.05 * exact

    authors = defaultdict(set)
    for _, o in docs:
        authors[o["original_language"]].update(r["author"] for r in o["comments"])
    est = _as_dict(P.approx_distinct_authors_by_language(spark, tables), ["original_language"], ["n_authors"])
    assert set(est) == {(k,) for k in authors}
    for (k,), (n,) in est.items():
        assert abs(n - len(authors[k])) <= 0.05 * len(authors[k])

    ids = defaultdict(set)
    for _, o in docs:
        ids[o["id"]].update(r["id"] for r in o["comments"])
    ranked = sorted(((len(v), k) for k, v in ids.items()), key=lambda t: (-t[0], t[1]))[:20]
    got = [(r["rank"], r["movie_id"], r["n_reviews"]) for r in P.top_reviewed_movies(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (n, k) in enumerate(ranked)]


def _movie(mid, date, lang, genres, comments, **extra):
    """A made-up movie document for tests."""
    doc = {
        "backdrop_path": None, "adult": False, "vote_count": 1, "poster_path": "/p.jpg", "genre_ids": genres,
        "id": mid, "release_date": date, "original_language": lang, "popularity": 1.5, "original_title": "t",
        "title": "t", "overview": "o", "video": False, "vote_average": 5.0,
        "comments": [{"author": "a", "url": "u", "id": f"{mid}-{i}", "content": c, "sentiment": s} for i, (c, s) in enumerate(comments)],
    }
    doc.update(extra)
    return json.dumps(doc)


SIX_MOVIES = [
    _movie(1, "2016-09-29", "en", [18, 28], [("good film", 1), ("bad  film ", 0)]),
    _movie(2, "2016-01-15", "en", [28, 18], [("great", 1)]),
    _movie(3, "1950-09-01", "fr", [18, 28], [("très bon", 1), ("", 0), (" ", 0)]),
    _movie(4, "1950-12-24", "ja", [16, 9999], [("fine", 1)]),
    _movie(5, "1999-05-05", "en", [35], []),
    _movie(6, "2000-02-02", "fr", [], [("dull", 0)]),
]


def _topic(spark, values, start=0):
    rows = [(start + i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset bigint, msg_ts timestamp, msg_key string, msg_value string")


def test_six_movie_fixture(spark):
    t = M.movie_table(_topic(spark, SIX_MOVIES))
    assert _as_dict(A.movies_by_language(t), ["original_language"], ["n_movies"]) == {("en",): (3,), ("fr",): (2,), ("ja",): (1,)}
    assert _as_dict(A.reviews_by_sentiment(t), ["sentiment"], ["n_reviews"]) == {(0,): (4,), (1,): (4,)}
    assert _as_dict(A.reviews_by_month(t), ["month"], ["n_reviews"]) == {("01",): (1,), ("02",): (1,), ("09",): (5,), ("12",): (1,)}
    years = _as_dict(A.positive_rate_by_year(t), ["year"], ["n_positive", "n_reviews"])
    assert years == {("1950",): (2, 4), ("2000",): (0, 1), ("2016",): (2, 3)}
    assert _as_dict(A.movies_by_genre_id(t), ["genre_id"], ["n_movies"]) == {
        (16,): (1,), (18,): (3,), (28,): (3,), (35,): (1,), (9999,): (1,)
    }
    lists = _as_dict(A.positive_rate_by_genre_list(t), ["genre_ids"], ["n_positive", "n_reviews"])
    assert lists == {((),): (0, 1), ((16, 9999),): (1, 1), ((18, 28),): (2, 5), ((28, 18),): (1, 1)}
    words = _as_dict(A.analyzed_movie_word_counts(t), ["movie_id"], ["comment_words"])
    assert words == {(1,): (5,), (2,): (1,), (3,): (3,), (4,): (1,), (5,): (0,), (6,): (1,)}


def test_copies_of_a_record_count_once(spark):
    t = _topic(spark, SIX_MOVIES)
    doubled = t.unionByName(t.where("msg_offset = 2"))
    years = _as_dict(A.positive_rate_by_year(M.movie_table(doubled)), ["year"], ["n_positive", "n_reviews"])
    assert years[("1950",)] == (2, 4)




def test_release_periods_on_short_dates(spark):
    df = spark.createDataFrame([("2016-09-29",), ("2016",), ("",), ("20",)], "d string")
    got = [(r.y, r.m) for r in df.select(release_year("d").alias("y"), release_month("d").alias("m")).collect()]
    assert got == [("2016", "09"), ("2016", None), (None, None), (None, None)]


@pytest.mark.parametrize("scale", SCALES)
def test_totals_agree_and_records_partition(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    total = sum(r.n_reviews for r in P.reviews_by_sentiment(spark, tables).collect())
    by_list = sum(r.n_reviews for r in P.positive_rate_by_genre_list(spark, tables).collect())
    assert by_list == total
    movies = P.validate_scored_movies(spark, tables)
    dated = movies.where("length(release_date) >= 7")
    assert sum(r.n_reviews for r in P.reviews_by_month(spark, tables).collect()) == sum(r.n_reviews for r in dated.collect())
    year_dated = movies.where("length(release_date) >= 4")
    assert sum(r.n_reviews for r in P.positive_rate_by_year(spark, tables).collect()) == sum(
        r.n_reviews for r in year_dated.collect()
    )
    valid = {r.msg_offset for r in movies.collect()}
    rejected = {r.msg_offset for r in P.rejected_scored_messages(spark, tables).collect()}
    rows = spark.read.parquet(f"{tables}/scored_messages.parquet").collect()
    nonblank = {r.msg_offset for r in rows if not brute.is_blank(r.msg_value)}
    assert valid | rejected == nonblank and not (valid & rejected)


def test_word_count_follows_single_space_splitting(spark):
    from reelmood.functions.measures import word_count

    cases = {"": 1, " ": 0, "   ": 0, "a": 1, "a b": 2, "a  b": 3, " a": 2, "a ": 1, "a\tb": 1, "a \n b ": 3}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.n for r in df.select("s", word_count("s").alias("n")).collect()}
    assert got == cases
    assert all(brute.word_count(k) == v for k, v in cases.items())
