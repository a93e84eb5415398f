"""Scoring reviews inside documents: labels, untouched fields, idempotence, rejects."""

import json

from reelmood.operators import model as ML
from reelmood.operators import scoring as S
from reelmood.operators import text as TX


def _model(spark):
    return spark.createDataFrame(
        [("superb", 3, 1.2, 1.0), ("boring", 3, 1.4, -1.0), ("film", 5, 1.0, 0.1), (None, None, None, -0.05)],
        "term string, df bigint, idf double, weight double",
    )


# Made-up documents: one with an unknown field and a stale sentiment, one with no reviews.
DOCS = [
    {"id": 1, "title": "a", "extra": {"k": [1, None]}, "poster_path": None,
     "comments": [{"content": "Superb film", "author": "x", "sentiment": 0, "note": "keep"},
                  {"content": "boring boring film"}, {"content": ""}]},
    {"id": 2, "title": "b", "comments": []},
    {"id": 3, "title": "c", "comments": [{"content": "film"}]},
]
BAD = ['{"id": 4, "comments": [{"content": 5}]}', '{"id": 5}', "{'id': 6}", '[{"id": 7}]', " "]


def _messages(spark):
    values = [json.dumps(d) for d in DOCS] + BAD
    return spark.createDataFrame(list(enumerate(values)), "msg_offset bigint, msg_value string")


def test_scores_every_review_and_keeps_the_rest(spark):
    model = _model(spark)
    scored, rejected = S.score_messages(_messages(spark), model)
    got = {r.msg_offset: (r.n_reviews, r.n_positive, json.loads(r.document)) for r in scored.collect()}
    assert set(got) == {0, 1, 2}
    texts = spark.createDataFrame(
        [(0, 0, "Superb film"), (0, 1, "boring boring film"), (0, 2, ""), (2, 0, "film")],
        "msg_offset bigint, position int, text string",
    )
    keys = ["msg_offset", "position"]
    want = {
        (r.msg_offset, r.position): 1 if r.label == "positive" else 0
        for r in ML.score_documents(texts, TX.term_counts(texts, keys), model, keys).collect()
    }
    for off, (n, npos, doc) in got.items():
        src = DOCS[off]
        assert n == len(src["comments"]) and npos == sum(r["sentiment"] for r in doc["comments"])
        for i, (old, new) in enumerate(zip(src["comments"], doc["comments"])):
            assert new["sentiment"] == want[(off, i)]
            assert {k: v for k, v in new.items() if k != "sentiment"} == {k: v for k, v in old.items() if k != "sentiment"}
        assert {k: v for k, v in doc.items() if k != "comments"} == {k: v for k, v in src.items() if k != "comments"}
    assert got[0][2]["comments"][2]["sentiment"] == 0  # no known term: the intercept (negative) decides
    assert {r.msg_offset: r.reason for r in rejected.collect()} == {3: "no_scorable_comments", 4: "no_scorable_comments", 5: "malformed", 6: "malformed"}


def test_scoring_twice_changes_nothing(spark):
    model = _model(spark)
    once, _ = S.score_messages(_messages(spark), model)
    again_in = once.selectExpr("msg_offset", "document AS msg_value")
    twice, _ = S.score_messages(again_in, model)
    a = {r.msg_offset: json.loads(r.document) for r in once.collect()}
    b = {r.msg_offset: json.loads(r.document) for r in twice.collect()}
    assert a == b
