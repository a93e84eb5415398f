"""Phrases against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelmood.llm import lookup, phrases


def brute(rows, top, longest=3, least=10):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = {}
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *p), a in often.items():
        cuts = [(10**6 * a * a // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k, counts[lang, *p[:k]], counts[lang, *p[k:]]) for k in range(1, len(p))]
        longer = [q for q, b in often.items() if q[0] == lang and len(q) > len(p) + 1 and 100 * b >= 50 * a and any(q[i : i + len(p)] == tuple(p) for i in range(1, len(q)))]
        if not longer:
            score, _, left, right = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {
        (lang, n + 1): (p.decode(), -a, left, right, totals[lang], -s)
        for lang, found in out.items()
        for n, (s, a, p, left, right) in enumerate(sorted(found)[:top])
    }


@pytest.mark.parametrize("dense", [phrases.DENSE, 50])  # the second also has many parts
@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_match_brute_force(spark, dense, longest, monkeypatch):
    monkeypatch.setattr(phrases, "DENSE", dense)
    monkeypatch.setattr(phrases, "SIDE", 8)
    if dense == 50:
        monkeypatch.setattr(phrases, "PART", 500)
    rng = random.Random(2)
    words = ["New", "york", "é", "A", "a", "ab", "x y", "中文", *(f"w{i}" for i in range(30))]
    glue = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]
    rows = [(None, "en"), ("", None), (" .\n", "en"), ("a " * 500, "fr")]
    for i in range(250):
        text = "".join(rng.choice(words[: rng.randint(3, len(words))]) + rng.choice(glue[: rng.choice([1, 3, 8])]) for _ in range(rng.randint(1, 80)))
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    docs = spark.createDataFrame([(*r, i, "k") for i, r in enumerate(rows)], "text string, lang string, n int, keys string")
    got = {(r["lang"], r["rank"]): tuple(r)[2:] for r in phrases.mine_phrases(docs, 60, longest).collect()}
    assert got == brute(rows, 60, longest)


def test_tiles_count_as_sorting_does():
    rng = np.random.default_rng(3)
    left, right = (np.minimum(rng.zipf(1.3, 300_000), 5000).astype(np.int64) for _ in range(2))
    keys, counts, place = phrases.count_tiles(left, right)
    want, many = np.unique(left << 32 | right, return_counts=True)
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == dict(zip(want.tolist(), many.tolist(), strict=True))
    assert (keys[place] == (left << 32 | right)).all()


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string"), 5).count() == 0


@pytest.mark.parametrize("key_bits", [63, 21, 10])
def test_packed_blocks_add_up(key_bits, monkeypatch):
    monkeypatch.setattr(phrases, "KEY_BITS", key_bits)
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for size in (900, 0, 1, 400):
        ranks = np.unique(rng.integers(0, 12, (size, 3)), axis=0)
        counts = rng.integers(1, 9, len(ranks))
        rows += phrases._blocks(phrases._keys(ranks, 4, 10), counts, 7)
        for phrase, count in zip(ranks.tolist(), counts.tolist(), strict=True):
            want[tuple(phrase)] = want.get(tuple(phrase), 0) + count
    got = {}
    for part in range(7):
        words, total = phrases._add_up(lookup.table_of_rows([r for r in rows if r[0] == part], phrases._BLOCK), 4, 10, 6)
        assert not words[3].any()
        got |= {tuple(w - 1 for w in phrase[:3]): f for *phrase, f in zip(*(x.tolist() for x in words), total.tolist(), strict=True)}
    assert got == {phrase: f for phrase, f in want.items() if f >= 6}
