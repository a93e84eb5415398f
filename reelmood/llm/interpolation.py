"""Score texts by a bigram model with deleted interpolation.

A word's probability mixes its share after the word before it, its share in all
text, and an equal share for every word. How much each counts depends on how
often the context was seen: contexts fall into buckets by frequency, and
expectation-maximisation learns each bucket's weights on documents left out of
the counts. The counts of all documents then take part in the scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm import lookup
from reelmood.sources.tables import read_table

#: Buckets of contexts by the binary logarithm of their count; the last is open.
BUCKETS = 24
#: Held-out words are summed up in cells of this many steps per doubling of either probability.
STEPS = 4
ROUNDS = 100
END = np.uint64(0x9E3779B97F4A7C15)
_ASKED = "batch int, part int, n int, keys binary, counts binary, held binary"
_CELLS = "bucket double, by_pair double, by_word double, n double, pair double, word double"
_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
_ANSWER = "batch int, part int, n int, counts binary, held binary, tokens bigint, types bigint"


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each word and of each pair with the word before, an end after every text, and the tokens per text.

    The lowest bit tells words (0) from pairs (1). The end also stands before a text's first word.
    """
    words, counts = lookup.lower_words(texts)
    per_text = counts + 1
    ends = np.cumsum(per_text) - 1
    token = np.full(int(per_text.sum()), END)
    inner = np.ones(len(token), dtype=bool)
    inner[ends] = False
    token[inner] = lookup.word_hashes(words)
    before = np.concatenate([[END], token[:-1]]).astype(np.uint64)
    pair = lookup.mixed(before * np.uint64(3) + lookup.mixed(token))
    return token & ~np.uint64(1), pair | np.uint64(1), per_text


def _ask(parts: int) -> Callable[[pa.Table], pa.Table]:
    """What a batch asks: its different keys with their counts in training texts, apart for those that train the weights."""

    def ask(docs: pa.Table) -> pa.Table:
        word, pair, per_text = _sequence(docs["text"].combine_chunks())
        role = np.repeat(docs["role"].to_numpy(), per_text)
        keys, which = np.unique(np.concatenate([word, pair]), return_inverse=True)
        count = [np.bincount(which[np.concatenate([role, role]) == r], minlength=len(keys)).astype(np.uint32) for r in (1, 2)]
        rows = [
            (docs["batch"][0].as_py(), part, s.stop - s.start, lookup.pack_keys(keys[s]), lookup.squeeze(count[0][s]), lookup.squeeze(count[1][s]))
            for part, s in lookup.by_owner(keys, parts)
        ]
        return lookup.table_of_rows(rows, _ASKED)

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of a part's keys over all batches and send each batch the sums of its own."""
    rows = asked.to_pylist()
    keys, which = np.unique(np.concatenate([lookup.unpack_keys(r["keys"], r["n"]) for r in rows]), return_inverse=True)
    sums = [np.bincount(which, np.concatenate([lookup.unsqueeze(r[c], r["n"], np.uint32) for r in rows])) for c in ("counts", "held")]
    is_word = (keys & np.uint64(1)) == 0
    seen = (sums[0] + sums[1])[is_word]
    out, at = [], 0
    for i, r in enumerate(rows):
        mine = which[at : (at := at + r["n"])]
        packed = [lookup.squeeze(s[mine].astype(np.uint32)) for s in sums]
        out.append((r["batch"], r["part"], r["n"], *packed, *((int(seen.sum()), int((seen > 0).sum())) if i == 0 else (0, 0))))
    return lookup.table_of_rows(out, _ANSWER)


def _counts(docs: pa.Table, answers: pa.Table) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Tokens per text and, without and within the texts that train the weights, counts of word, context and pair for each token."""
    word, pair, per_text = _sequence(docs["text"].combine_chunks())
    _, which = np.unique(np.concatenate([word, pair]), return_inverse=True)
    rows = sorted(answers.select(["part", "n", "counts", "held"]).to_pylist(), key=lambda r: r["part"])
    out = []
    for c in ("counts", "held"):
        count = np.concatenate([lookup.unsqueeze(r[c], r["n"], np.uint32) for r in rows]).astype(np.float64)[which]
        words = count[: len(word)]
        starts = np.cumsum(per_text) - per_text
        context = np.concatenate([[0.0], words[:-1]])
        context[starts] = words[starts + per_text - 1]  # the end stands before each text
        out.append((words, context, count[len(word) :]))
    return per_text, out


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def _cells(tokens: int, types: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sum up held-out words in cells of similar context counts and probabilities, as multiples of an equal share."""

    def cells(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return lookup.table_of_rows([], _CELLS)
        _, ((word, context, pair), _) = _counts(docs, answers)
        pair, word = pair / np.maximum(context, 1) * (types + 1), word / max(tokens, 1) * (types + 1)
        step = lambda x: np.floor(STEPS * np.log2(x + 1e-3))
        frame = pd.DataFrame({"bucket": _bucket(context), "by_pair": step(pair), "by_word": step(word), "n": 1.0, "pair": pair, "word": word})
        return pa.Table.from_pandas(frame.astype(float).groupby(["bucket", "by_pair", "by_word"], as_index=False).sum(), preserve_index=False)

    return cells


def learn_weights(cells: pd.DataFrame) -> np.ndarray:
    """Weights of pair, word and equal share for each bucket, by expectation-maximisation; an empty bucket trusts no pair."""
    weights = np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    for bucket, rows in cells.groupby("bucket"):
        n = rows["n"].to_numpy()
        shares = np.stack([rows["pair"] / n, rows["word"] / n, np.ones(len(n))], axis=1)
        w = np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            part = w * shares
            w = (part / part.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
        w = np.maximum(w, 1e-6)
        weights[int(bucket)] = w / w.sum()
    return weights


def _score(tokens: int, types: int, weights: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return lookup.table_of_rows([], _SCORES)
        per_text, (rest, held) = _counts(docs, answers)
        word, context, pair = (a + b for a, b in zip(rest, held, strict=True))
        w = weights[_bucket(context)].T
        model = w[0] * pair / np.maximum(context, 1) + w[1] * word / max(tokens, 1) + w[2] / (types + 1)
        base = (word + 0.1) / (tokens + 0.1 * (types + 1))
        text = np.repeat(np.arange(len(per_text)), per_text)
        total = lambda x: np.bincount(text, x, minlength=len(per_text))
        known = total(word > 0).astype(np.int64)
        return lookup.table([docs["doc_id"].to_numpy(), per_text, known, total(np.log10(base)), total(np.log10(model))], _SCORES)

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of texts (doc_id, text, role), learnt from those with role 1 and 2.

    Role 0 is only scored; role 2 trains the weights before its counts join the
    model. Words are split at ASCII white space with A-Z in lower case; every
    text ends with one more token. Returns doc_id, n_tokens, n_known, train_tokens,
    base_score (single words with 0.1 added to each count) and score. A null
    text has the end alone. Without training texts all words are equally likely.
    """
    batches = lookup.batch_count(docs)
    own = F.when(F.col("role") == 2, F.lit(batches) + lookup.batch_of(batches // 8 + 1)).otherwise(lookup.batch_of(batches))
    dealt = docs.withColumn("batch", own.cast("int"))
    asked = dealt.groupBy("batch").applyInArrow(_ask(batches), _ASKED)
    answers = asked.groupBy("part").applyInArrow(_answer, _ANSWER).checkpoint()
    tokens, types = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("types")).first())
    replies = answers.select("batch", "part", "n", "counts", "held")
    trains = dealt.where("role = 2").groupBy("batch").cogroup(replies.where(F.col("batch") >= batches).groupBy("batch"))
    cells = trains.applyInArrow(_cells(tokens, types), _CELLS)
    sums = [F.sum(c).alias(c) for c in ("n", "pair", "word")]
    weights = learn_weights(cells.groupBy("bucket", "by_pair", "by_word").agg(*sums).toPandas())
    scored = dealt.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(
        _score(tokens, types, weights), _SCORES
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them, dealt by a checksum of the id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.when(fold == 0, 0).when(fold == 1, 2).otherwise(1).alias("role"))
    return score_texts(docs).select(
        "doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
