"""Archives written and read back, whole, in segments and damaged."""

import base64
import gzip
import hashlib
import random

import pytest

from reelmood.llm import warc

SCHEMA = "page_id bigint, url string, html string, sha1 string, salt int, last bigint"


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 10])
def test_pages_come_back_whole_and_copies_refer_to_the_last_one(spark, scratch, least):
    # Made-up pages; one holds text that looks like the end of a record and the start of another.
    rng = random.Random(1)
    texts = [None, "", "short", "short", "é" * 50, "WARC/1.1\r\n\r\n0\r\n\r\n", *["".join(rng.choices("abé\r\n", k=n)) for n in (300, 5000, 5001)]]
    texts += texts[-2:] * 3
    rows = [(i, None if i == 3 else "http://a.example/é\r\n", t, "x", 1, 2) for i, t in enumerate(texts)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch}/warc", least, segment=700)
    got = {int(r["id"].split(":")[2]): r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        last = max(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        first = last == i or len(data) < least
        r = got[i]
        assert (r["type"], r["payload_bytes"], r["payload_digest"], r["problem"]) == ("response" if first else "revisit", len(data), _digest(text), None)
        assert r["payload"] == (data if first else None)
        assert r["refers_to"] == (None if first else got[last]["id"])


def test_repeated_rows_missing_ids_and_no_rows(spark, scratch):
    rows = [(7, "u", "x" * 900), (7, "u", "x" * 900), (None, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch}/some", segment=300)
    got = warc.read_archives(spark, f"{scratch}/some").collect()
    assert sorted((r["type"], r["payload_bytes"]) for r in got) == [("response", 1), ("response", 900), ("response", 900)]
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_damaged_records_are_named():
    page = {"page_id": 1, "url": "u", "html": "word " * 400, "same_as": None, "sha1": hashlib.sha1(("word " * 400).encode()).hexdigest()}
    data = warc.END.join([*warc.page_records(page, "2020-01-01T00:00:00Z", 500), b""])
    names = [f.split()[0] for f in warc._SEGMENT.split(", ")]
    segments = [dict(zip(names, warc._segment(*r), strict=True)) for r in warc.parse_records(gzip.compress(data))]
    problem = lambda parts: warc.read_response(parts)[-1]
    assert len(segments) > 3 and problem(segments[::-1]) is None
    assert problem([*segments[:1], *segments[2:]]) == "missing segment"
    assert problem(segments[:-1]) == "wrong total length"
    changed = lambda old, new: [s | {"block": s["block"].replace(old, new)} for s in segments]
    assert problem(changed(b"word", b"work")) == "wrong digest"
    assert problem(changed(b"7d0\r\n", b"7d1\r\n")) == "broken chunks"
    with pytest.raises(ValueError):
        list(warc.parse_records(data[:-9] + b"x" * 9))
