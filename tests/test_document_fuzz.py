"""Randomised documents: the Spark rules and the Python statement of them agree on every row."""

import json
import random

import brute
from reelmood.operators import movies as M

# Odd values a field may take in made-up test documents.
POOL = [
    None, True, False, 0, -1, 7, 5.0, 1.5, -0.0, 1e3, 2147483647, 2147483648, -2147483648, -2147483649,
    10**20, "", " ", "7", "x", "ü", "中", [], [1], [1, 2.0], ["1"], [None], {}, {"a": 1},
]
FIELDS = [
    "id", "vote_count", "adult", "video", "popularity", "vote_average", "title", "original_title",
    "overview", "release_date", "original_language", "genre_ids", "backdrop_path", "poster_path", "comments",
]
REVIEW_FIELDS = ["author", "url", "id", "content", "sentiment"]


def _base(rnd):
    return {
        "backdrop_path": None, "adult": False, "vote_count": 3, "genre_ids": [18, 28], "id": rnd.randint(1, 10**6),
        "release_date": "2016-09-29", "original_language": "en", "popularity": 1.5, "original_title": "x",
        "title": "x", "overview": "o", "video": False, "vote_average": 6.0,
        "comments": [{"author": "a", "url": "u", "id": "r1", "content": "good", "sentiment": 1}],
    }


def _mutate(rnd, doc):
    for _ in range(rnd.randint(0, 3)):
        kind = rnd.random()
        if kind < 0.5:
            doc[rnd.choice(FIELDS)] = rnd.choice(POOL)
        elif kind < 0.7:
            doc.pop(rnd.choice(FIELDS), None)
        elif kind < 0.9 and isinstance(doc.get("comments"), list) and doc["comments"]:
            r = doc["comments"][0]
            if isinstance(r, dict):
                if rnd.random() < 0.7:
                    r[rnd.choice(REVIEW_FIELDS)] = rnd.choice(POOL)
                else:
                    r.pop(rnd.choice(REVIEW_FIELDS), None)
        else:
            doc["extra_" + str(rnd.randint(0, 3))] = rnd.choice(POOL)
    text = json.dumps(doc, ensure_ascii=rnd.random() < 0.5)
    tail = rnd.random()
    if tail < 0.05:
        text = text[: rnd.randint(1, len(text) - 1)]
    elif tail < 0.1:
        text = text + rnd.choice([" ", "\n", "\t", " x", "}", ",", "\r\n"])
    elif tail < 0.13:
        text = text.replace('"id"', '"id": 1, "id"', 1)
    return text


def test_random_documents_agree_with_python(spark):
    rnd = random.Random(20270109)
    values = [_mutate(rnd, _base(rnd)) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(values)), "msg_offset bigint, msg_value string")
    for scored in (True, False):
        got = {r.msg_offset: r.reason for r in M.with_documents(df, scored=scored).collect()}
        for i, v in enumerate(values):
            o = brute.parse_object(v)
            want = None if brute.is_valid_movie(o, scored) else ("malformed" if o is None else "schema")
            assert got[i] == want, (scored, v)
