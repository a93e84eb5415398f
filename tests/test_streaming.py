"""Streaming jobs: totals across batches and restarts equal the batch answer."""

import json


from reelmood.operators import aggregates as A
from reelmood.operators import movies as M
from reelmood.sources.topics import TOPIC_SCHEMA, stream_topic
from reelmood.streaming import jobs as JB
from reelmood.streaming import sinks
from test_analytics import SIX_MOVIES


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _rows(values, start):
    return [(start + i, None, None, v) for i, v in enumerate(values)]


def _stream(spark, folder):
    return stream_topic(spark, folder + "/*", max_files_per_trigger=1)


def test_rates_survive_a_restart(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/series", f"{scratch}/ck"
    _land(spark, topic, "part1", _rows(SIX_MOVIES[:3], 0))
    JB.start_metric(_stream(spark, topic), A.positive_rate_by_year, out, ck, ["year"]).awaitTermination()
    first = {r.year: (r.n_positive, r.n_reviews) for r in sinks.latest_snapshot(spark, out).collect()}
    assert first["1950"] == (1, 3)

    # Second landing: movies 4 to 6 plus a re-delivered copy of offset 2.
    _land(spark, topic, "part2", _rows(SIX_MOVIES[3:], 3) + [(2, None, None, SIX_MOVIES[2])])
    JB.start_metric(_stream(spark, topic), A.positive_rate_by_year, out, ck, ["year"]).awaitTermination()
    final = {r.year: (r.n_positive, r.n_reviews) for r in sinks.latest_snapshot(spark, out).collect()}
    movies = M.movie_table(spark.read.parquet(topic + "/*"))
    batch = {r.year: (r.n_positive, r.n_reviews) for r in A.positive_rate_by_year(movies).collect()}
    assert final["1950"] == (2, 4)
    assert final == batch


def test_archive_and_side_outputs_have_no_repeats(spark, scratch):
    topic = f"{scratch}/topic"
    # Made-up topic values: the six movies plus a blank, a malformed and an invalid record.
    vals = SIX_MOVIES + ["", "{'bad': 1}", '{"id": 1}']
    _land(spark, topic, "part1", _rows(vals[:5], 0))
    _land(spark, topic, "part2", _rows(vals[5:], 5) + [(1, None, None, vals[1])])
    for _ in range(2):
        JB.start_archive(_stream(spark, topic), f"{scratch}/archive", f"{scratch}/counts", f"{scratch}/ck1").awaitTermination()
        JB.start_raw_archive(_stream(spark, topic), f"{scratch}/raw", f"{scratch}/ck2").awaitTermination()
        JB.start_first_copies(_stream(spark, topic), f"{scratch}/first", f"{scratch}/ck3").awaitTermination()
        JB.start_quarantine(_stream(spark, topic), f"{scratch}/rej", f"{scratch}/ck4").awaitTermination()
        JB.start_drain(_stream(spark, topic), f"{scratch}/drain", f"{scratch}/ck5").awaitTermination()
    arch = JB.read_archive(spark, f"{scratch}/archive")
    assert sorted(r.msg_offset for r in arch.collect()) == list(range(len(vals)))
    counts = sinks.read_appended(spark, f"{scratch}/counts").collect()
    assert sorted(r.n_rows for r in counts) == [5, 5]
    raw = spark.read.json(f"{scratch}/raw").collect()
    assert sorted(r.msg_offset for r in raw) == sorted(list(range(len(vals))) + [1])
    first = {r.msg_value: (r.msg_offset, r.n_copies) for r in JB.read_first_copies(spark, f"{scratch}/first").collect()}
    assert first[vals[1]] == (1, 2) and len(first) == len(vals)
    rej = {r.msg_offset: r.reason for r in sinks.read_appended(spark, f"{scratch}/rej").collect()}
    assert rej == {7: "malformed", 8: "schema"}
    drain = sinks.latest_snapshot(spark, f"{scratch}/drain").first()
    assert (drain.n_records, drain.n_blank, drain.n_malformed, drain.n_parsed, drain.max_offset) == (9, 1, 1, 7, 8)


def test_latest_movie_per_id_is_merged_across_batches(spark, scratch):
    topic = f"{scratch}/topic"
    v1 = SIX_MOVIES[0]
    doc = json.loads(v1)
    doc["title"] = "renamed"
    doc["comments"] = doc["comments"][:1]
    _land(spark, topic, "part1", _rows([v1, SIX_MOVIES[1]], 0))
    _land(spark, topic, "part2", _rows([json.dumps(doc)], 2))
    JB.start_latest_movies(_stream(spark, topic), f"{scratch}/latest", f"{scratch}/ck").awaitTermination()
    got = {r.movie_id: (r.msg_offset, r.title, r.n_reviews, r.n_positive) for r in JB.read_latest_movies(spark, f"{scratch}/latest").collect()}
    assert got == {1: (2, "renamed", 1, 1), 2: (1, "t", 1, 1)}


def test_backlog_of_bad_records_ends(spark, scratch):
    topic = f"{scratch}/topic"
    # Made-up backlog holding only broken records.
    _land(spark, topic, "part1", _rows(["{", " ", "[1]"], 0))
    JB.start_drain(_stream(spark, topic), f"{scratch}/drain", f"{scratch}/ck").awaitTermination()
    r = sinks.latest_snapshot(spark, f"{scratch}/drain").first()
    assert (r.n_records, r.n_blank, r.n_malformed, r.n_parsed) == (3, 1, 2, 0)


def _rows_of(df):
    cols = sorted(df.columns)
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()), key=repr)


def test_stream_jobs_equal_batch_jobs(spark, data_root):
    from reelmood.plans import analytics as P
    from reelmood.plans import streams as ST

    tables = f"{data_root}/odd"
    pairs = [
        (ST.stream_movies_by_language, P.movies_by_language),
        (ST.stream_reviews_by_sentiment, P.reviews_by_sentiment),
        (ST.stream_reviews_by_month, P.reviews_by_month),
        (ST.stream_positive_rate_by_month, P.positive_rate_by_month),
        (ST.stream_positive_rate_by_year, P.positive_rate_by_year),
        (ST.stream_movies_by_genre_id, P.movies_by_genre_id),
        (ST.stream_positive_rate_by_genre_list, P.positive_rate_by_genre_list),
        (ST.stream_positive_rate_by_genre, P.positive_rate_by_genre),
        (ST.stream_movies_by_genre_name, P.movies_by_genre_name),
        (ST.stream_analyzed_movies, P.analyzed_movie_word_counts),
    ]
    for stream_job, batch_job in pairs:
        assert _rows_of(stream_job(spark, tables)) == _rows_of(batch_job(spark, tables)), stream_job.__name__
    chart = [(r["rank"], r["year"], r["positive_rate"]) for r in ST.year_series_chart_data(spark, tables).orderBy("rank").collect()]
    years = sorted((r.year, r.positive_rate) for r in P.positive_rate_by_year(spark, tables).collect())[:200]
    assert chart == [(i + 1, y, p) for i, (y, p) in enumerate(years)]
    rej = {r.msg_offset: r.reason for r in ST.stream_rejected_messages(spark, tables).collect()}
    assert rej == {r.msg_offset: r.reason for r in P.rejected_scored_messages(spark, tables).collect()}


def test_bounded_copy_state_gives_the_same_totals(spark, scratch):
    import datetime

    topic = f"{scratch}/topic"
    t0 = datetime.datetime(2026, 3, 1)
    rows = [(i, t0 + datetime.timedelta(minutes=i), None, v) for i, v in enumerate(SIX_MOVIES)]
    _land(spark, topic, "part1", rows[:3])
    _land(spark, topic, "part2", rows[3:] + [rows[2]])
    out, ck = f"{scratch}/series", f"{scratch}/ck"
    for _ in range(2):
        JB.start_metric(_stream(spark, topic), A.positive_rate_by_year, out, ck, ["year"], dedupe_within="1 hour").awaitTermination()
    final = {r.year: (r.n_positive, r.n_reviews) for r in sinks.latest_snapshot(spark, out).collect()}
    assert final == {"1950": (2, 4), "2000": (0, 1), "2016": (2, 3)}


def test_score_then_aggregate_across_a_restart(spark, data_root, scratch):
    from reelmood.plans.corpus import trained_model

    tables = f"{data_root}/sf0.01"
    model = trained_model(spark, tables)
    raw = spark.read.parquet(f"{tables}/movie_messages.parquet").orderBy("msg_offset").collect()
    rows = [(r.msg_offset, r.msg_ts, r.msg_key, r.msg_value) for r in raw]
    half = len(rows) // 2
    topic, scored_topic, series = f"{scratch}/raw", f"{scratch}/scored", f"{scratch}/series"
    _land(spark, topic, "part1", rows[:half])
    for part in ("part2", None):
        JB.start_scoring(_stream(spark, topic), model, scored_topic, f"{scratch}/rej", f"{scratch}/ck1").awaitTermination()
        scored_stream = stream_topic(spark, sinks.batch_files(scored_topic), max_files_per_trigger=1)
        JB.start_metric(scored_stream, A.positive_rate_by_year, series, f"{scratch}/ck2", ["year"]).awaitTermination()
        if part:
            _land(spark, topic, part, rows[half:])
    final = {r.year: (r.n_positive, r.n_reviews) for r in sinks.latest_snapshot(spark, series).collect()}
    landed = sinks.read_appended(spark, scored_topic)
    assert landed.count() == landed.select("msg_offset").distinct().count()
    batch = {r.year: (r.n_positive, r.n_reviews) for r in A.positive_rate_by_year(M.movie_table(landed)).collect()}
    assert final == batch and final
