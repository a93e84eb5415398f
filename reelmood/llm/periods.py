"""Find stretches of words that repeat with a period, and collapse them.

A run is a stretch of words in which each word equals the one a period before it,
and which no neighbouring word extends. A run of period p that spans two periods
holds, in its first one, an aligned block of b words with 2b - 1 <= p <= 4b - 2,
for one b among 1, 2, 4 and so on. That block comes again p words later. So at each
of these scales a convolution gives the squared differences between every block and
all places in the window after it; where they are zero, the distance is a possible
period, and the stretch around it is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm import lookup

#: A prime with roots of unity for transforms of up to 2**30 numbers; products of two residues fit 64 bits.
PRIME, ROOT = np.uint64(3 * 2**30 + 1), 5
#: Numbers that are transformed together.
CHUNK = 1 << 19


def _reduced(a: np.ndarray) -> np.ndarray:
    """Numbers below twice the prime, reduced: those below the prime wrap round to large ones."""
    return np.minimum(a, a - PRIME)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    c = a * b
    return c - c // PRIME * PRIME


def _powers(order: int, count: int, inverse: bool) -> np.ndarray:
    """The first powers of a root of unity of an order that is a power of two."""
    base = pow(ROOT, (int(PRIME) - 1) // order, int(PRIME))
    base = pow(base, -1, int(PRIME)) if inverse else base
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, _product(powers, np.uint64(pow(base, len(powers), int(PRIME))))])
    return powers


def transform(a: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    shape, half = a.shape, a.shape[1] // 2
    while half:
        pairs = a.reshape(-1, 2, half)
        u, v = pairs[:, 0], pairs[:, 1]
        a = np.stack([_reduced(u + v), _product(_reduced(u + PRIME - v), _powers(2 * half, half, False))], axis=1)
        half //= 2
    return a.reshape(shape)


def restore(a: np.ndarray) -> np.ndarray:
    """The rows whose transforms these are."""
    shape, half = a.shape, 1
    while half < shape[1]:
        pairs = a.reshape(-1, 2, half)
        u, v = pairs[:, 0], _product(pairs[:, 1], _powers(2 * half, half, True))
        a = np.stack([_reduced(u + v), _reduced(u + PRIME - v)], axis=1)
        half *= 2
    return _product(a.reshape(shape), np.uint64(pow(shape[1], -1, int(PRIME))))


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Between each block and each place in its window, the sum of squared differences modulo the prime."""
    size, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    padded = np.zeros((2, len(blocks), 1 << (windows.shape[1] - 1).bit_length()), dtype=np.uint64)
    padded[0, :, :size], padded[1, :, : windows.shape[1]] = blocks[:, ::-1], windows
    both = restore(_product(transform(padded[0]), transform(padded[1])))[:, size - 1 : size - 1 + places]
    sums = np.zeros((len(blocks), windows.shape[1] + 1), dtype=np.uint64)
    np.cumsum(_product(windows, windows), axis=1, out=sums[:, 1:])
    own = _product(blocks, blocks).sum(1)[:, None]
    return (own + sums[:, size:] - sums[:, :-size] + np.uint64(2) * (PRIME - both)) % PRIME


def _ranks(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For stretches of 1, 2, 4... words, up to the longest: a number at each place, equal where stretches are.

    A stretch that occurs once has a negative number; longer ones there need no comparison.
    """
    ranks, size = [], 1
    several, code = np.arange(len(words)), words
    while size <= longest:
        _, number, count = np.unique(code, return_inverse=True, return_counts=True)
        twice = count[number] > 1
        rank = -1 - np.arange(len(words) - size + 1)
        several, number = several[twice], number[twice]
        rank[several] = number
        ranks.append(rank)
        several = several[several + size < len(rank)]
        several = several[rank[several + size] >= 0]
        code = rank[several] * len(words) + rank[several + size]
        size *= 2
    return ranks


def _equal_length(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from a and b on (or, with step -1, before them) are the same."""
    done = np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        for _ in range(2 if k == len(ranks) - 1 else 1):
            x, y = (p + done if step > 0 else p - done - (1 << k) for p in (a, b))
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(ranks[k]))
            same = inside.copy()
            same[inside] = ranks[k][x[inside]] == ranks[k][y[inside]]
            done[same] += 1 << k
    return done


def _seeds(words: np.ndarray, ends: np.ndarray, again: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of one size and the distances at which they come again, chunk by chunk.

    ``ends`` is the end of each word's text, ``again`` how far ahead the word
    comes next; a block with a word that does not come again in reach is passed over.
    """
    least, most = 2 * size - 1, 4 * size - 2
    starts = np.arange(0, len(words) - size - least + 1, size)
    near = np.maximum.reduceat(again[: len(starts) * size], starts) <= most if len(starts) else []
    starts = starts[near]
    starts = starts[starts + least + size <= ends[starts]]
    reach = np.arange(least, most + size)
    rows = max(1, CHUNK // (4 * size))
    for at in range(0, len(starts), rows):
        some = starts[at : at + rows]
        place = some[:, None] + reach
        windows = np.where(place < ends[some][:, None], words[np.minimum(place, len(words) - 1)] + 1, 0)
        zero = squared_differences(words[some[:, None] + np.arange(size)].astype(np.uint64) + np.uint64(1), windows.astype(np.uint64)) == 0
        block, distance = np.nonzero(zero)
        yield some[block], distance + least


def find_runs(words: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """All runs of at least ``least`` words and two periods, as rows of (start, length, smallest period), in order.

    ``words`` are numbers of words, text after text, ``counts`` how many each text
    has. No run crosses texts; starts count from the first text's start.
    """
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)[text]
    order = np.lexsort((words, text))
    again = np.full(len(words), len(words))
    same = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    again[order[:-1][same]] = np.diff(order)[same]
    # Between texts stands a word of its own, so that no stretch runs on.
    longest = int(counts.max())
    spaced = np.arange(len(words)) + text
    apart = np.arange(len(words) + len(counts)) + int(words.max()) + 1
    apart[spaced] = words
    ranks, found = None, [np.zeros((0, 3), dtype=np.int64)]
    size = 1
    while 2 * (2 * size - 1) <= longest:
        for block, distance in _seeds(words, ends, again, size):
            ranks = ranks or _ranks(apart, longest)
            at = spaced[block]
            ahead, before = (_equal_length(ranks, at, at + distance, step) for step in (1, -1))
            length = ahead + before + distance
            run = length >= np.maximum(least, 2 * distance)
            found.append(np.stack([block - before, length, distance], axis=1)[run])
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)  # of the periods of one stretch, the smallest counts
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Each text's runs of repeated words, and the text without the repeats.

    Reads doc_id and text; words lie between ASCII white space. Returns doc_id,
    n_words, runs (start, length and period in words, by start and period) and
    collapsed, the words that are in no run or only in a run's first period,
    joined by single spaces. Null and empty texts have no words and no runs.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lookup.small_batches(batches):
            flat, counts = lookup.split_words(batch["text"])
            runs = find_runs(flat.indices.to_numpy().astype(np.int64), counts, least)
            begins = np.cumsum(counts) - counts
            owner = np.searchsorted(np.cumsum(counts), runs[:, 0], side="right")
            depth = np.zeros(len(flat) + 1, dtype=np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(depth[:-1]) == 0
            offsets = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
            rows = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - begins[owner], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
            left = np.bincount(np.repeat(np.arange(len(counts)), counts)[kept], minlength=len(counts))
            words = pa.ListArray.from_arrays(offsets(left), flat.filter(pa.array(kept)).dictionary_decode().cast(pa.string()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(counts.astype(np.int64)),
                    "runs": pa.ListArray.from_arrays(offsets(np.bincount(owner, minlength=len(counts))), rows),
                    "collapsed": pc.binary_join(words, " "),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"].alias("period"), r["start"].alias("start"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = collapse_runs(docs).withColumn("best", longest)
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
