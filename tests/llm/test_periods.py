"""Runs of repeated words against brute force."""

import random

import numpy as np
import pytest

from reelmood.llm import periods


def brute_runs(words, least):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _texts():
    rng = random.Random(4)
    texts = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 300, ["a", "b"] * 40 + ["a"]]
    texts.append((["a"] * 30 + ["c"]) * 4)
    fib = [["a"], ["a", "b"]]
    while len(fib[-1]) < 300:
        fib.append(fib[-1] + fib[-2])
    texts.append(fib[-1])
    for _ in range(60):
        base = rng.choices("abcdefgh"[: rng.randint(2, 8)], k=rng.randint(1, 60))
        texts.append(rng.choices("ab", k=rng.randint(0, 20)) + base * rng.randint(1, 5) + base[: rng.randint(0, 20)] + rng.choices("ab", k=5))
    return texts


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_brute_force_in_one_batch_of_texts(least):
    texts = _texts()
    flat = np.array([ord(w) for t in texts for w in t])
    runs = periods.find_runs(flat, np.array([len(t) for t in texts]), least).tolist()
    at = 0
    for t in texts:
        assert [(s - at, n, p) for s, n, p in runs if at <= s < at + len(t)] == brute_runs(t, least)
        at += len(t)


def test_differences_are_exact():
    rng = np.random.default_rng(1)
    blocks, windows = rng.integers(0, 50, (3, 8)), rng.integers(0, 50, (3, 23))
    got = periods.squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64))
    assert got.tolist() == [[int(((b - w[t : t + 8]) ** 2).sum()) for t in range(16)] for b, w in zip(blocks, windows, strict=True)]


def test_texts_lose_their_repeats(spark):
    texts = [*(" ".join(t) for t in _texts()), None, "\n \t", "é ü  x"]
    docs = spark.createDataFrame([(i, t, i, "k") for i, t in enumerate(texts)], "doc_id bigint, text string, runs int, start string")
    got = {r["doc_id"]: r for r in periods.collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words, 12)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    digests = periods.run_digests(docs)
    assert digests.count() == len(texts) and periods.run_digests(docs.limit(0)).count() == 0
    row = {r["doc_id"]: r for r in digests.collect()}[6]
    assert (row["start"], row["length"], row["period"], row["exponent_milli"]) == (0, 124, 31, 4000)
