"""Group near-duplicate documents with b-bit MinHash.

Each document's set of word shingles is sketched by the smallest values of many
hash functions. Documents that agree on a band of them are candidates. Only the
low byte of each smallest value is kept beside the bands: the share of equal
bytes, less what chance makes equal, estimates how similar two sets are, and the
full sets confirm it.

A large group of near copies has too many pairs to compare. So each document
first meets one other: of the members of its bands that come first in one random
order, the foremost that looks alike. Most of a group is connected then, and only
documents outside a band's largest part meet its other members, by their full sets.
Large bands are cut into blocks that meet in many tasks. What they link are whole
parts, so that no link between documents is followed twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm import lookup
from reelmood.sources.tables import read_table

#: With 32 bands of 4, two sets of similarity 0.8 share no band once in 20 million times.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: How far below the threshold an estimate may fall for a first link. Pairs that miss it still meet in their bands.
MARGIN = 0.14
#: Shingles whose hashes are taken together, so that the arrays stay in the processor's cache.
CHUNK = 1 << 15
#: Shingles of a band's documents that meet in one block, and of all blocks in one task, on average.
BLOCK, TASK = 1 << 20, 1 << 22
_FACTORS = lookup.mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes, text after text, and how many each text has.

    A text with fewer words than ``size`` has one shingle of all of them; without words it has none.
    """
    words, counts = lookup.lower_words(texts)
    hashes = np.concatenate([lookup.word_hashes(words), np.zeros(size, dtype=np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(text))
    starts = np.flatnonzero((left >= size) | (left == counts[text]))
    shingle = np.zeros(len(starts), dtype=np.uint64)
    for i in range(size):
        shingle = lookup.mixed(shingle + np.where(left[starts] > i, hashes[starts + i], np.uint64(i)))
    text = text[starts]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.bincount(text[new], minlength=len(counts))


def _smallest(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smallest 32-bit value of each hash function over every non-empty set."""
    ends = np.cumsum(sizes)
    cuts = [0, *(np.flatnonzero(np.diff(ends // CHUNK)) + 1), len(sizes)]
    out = np.empty((len(sizes), HASHES), dtype=np.uint32)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part, begins = shingles[ends[a] - sizes[a] : ends[b - 1]], ends[a:b] - sizes[a:b] - (ends[a] - sizes[a])
        for i, factor in enumerate(_FACTORS):
            out[a:b, i] = np.minimum.reduceat(((part * factor) >> np.uint64(32)).astype(np.uint32), begins)
    return out


_SKETCH = "doc_id bigint, n_shingles bigint, digest binary, low binary, bands binary"


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in lookup.small_batches(batches):
        shingles, sizes = shingle_sets(batch["text"], size)
        full = np.flatnonzero(sizes)
        low, bands, digest = ([b""] * len(sizes) for _ in range(3))
        if len(full):
            least = _smallest(shingles, sizes[full])
            begins = np.cumsum(sizes[full]) - sizes[full]
            sums = [np.add.reduceat(lookup.mixed(shingles + np.uint64(k)), begins) for k in (0, 1)]
            keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(full), axis=0)
            for i in range(ROWS):
                keys = lookup.mixed(keys + least[:, i::ROWS])
            bytes_ = least.astype(np.uint8)
            for i, at in enumerate(full):
                low[at], bands[at], digest[at] = bytes_[i].tobytes(), keys[i].tobytes(), b"".join(s[i].tobytes() for s in sums)
        yield from lookup.table([batch["doc_id"], sizes, digest, low, bands], _SKETCH).to_batches()


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in lookup.small_batches(batches):
        shingles, sizes = shingle_sets(batch["text"], size)
        packed = [lookup.pack_keys(x) for x in np.split(shingles, np.cumsum(sizes)[:-1])]
        yield from lookup.table([batch["doc_id"], sizes, packed], "doc_id bigint, n int, keys binary").to_batches()


def _matrix(low: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(low), dtype=np.uint8).reshape(-1, HASHES)


def estimate(equal: np.ndarray) -> np.ndarray:
    """Similarity from the number of equal bytes, corrected for the one in 256 that are equal by chance."""
    return (equal / HASHES - 1 / 256) / (1 - 1 / 256)


def _alike(threshold: float) -> object:
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(estimate((_matrix(a) == _matrix(b)).sum(1)) >= threshold - MARGIN)

    return alike


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    percent = round(threshold * 100)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            hit = []
            for r in rows:
                if 100 * min(r["n_a"], r["n_b"]) >= percent * max(r["n_a"], r["n_b"]):
                    both = np.concatenate([lookup.unpack_keys(r["keys_a"], r["n_a"]), lookup.unpack_keys(r["keys_b"], r["n_b"])])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    if 100 * common >= percent * (len(both) - common):
                        hit.append((r["a"], r["b"]))
            yield from lookup.table_of_rows(hit, "a bigint, b bigint").to_batches()

    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("keys").alias(f"keys_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(similar, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach (id, component); each round halves the way to it."""
    both = links.union(links.select("b", "a")).toDF("id", "other").distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        nearer = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = nearer.join(jump, "next").select("id", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("moved"))
        moved = moved.checkpoint()
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels


def _link_block(component: np.ndarray, asks: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Components to join, as documents that ask are similar to ones of other components; none where links before it already lead."""
    _, shingle = np.unique(shingles, return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    _, part = np.unique(component, return_inverse=True)
    mine = np.zeros(shingle.max() + 1, dtype=bool)
    links = []
    for i in np.flatnonzero(asks):
        if (part == part[i]).all():
            continue
        own = shingle[begins[i] : begins[i] + sizes[i]]
        mine[own] = True
        common = np.add.reduceat(mine[shingle], begins, dtype=np.int64)
        mine[own] = False
        close = np.flatnonzero((part != part[i]) & (100 * common >= percent * (sizes + sizes[i] - common)))
        joined, first = np.unique(part[close], return_index=True)
        links += [(int(component[i]), int(component[j])) for j in close[first]]
        part[np.isin(part, joined)] = part[i]
    return links


def _link_blocks(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Links between components from all blocks of a task; each document's set comes once, however many blocks it is in."""

    def link(rows: pa.Table, sets: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return lookup.table_of_rows([], "a bigint, b bigint")
        sets = sets.sort_by("id")
        known = [lookup.unpack_keys(k, n) for k, n in zip(sets["keys"].to_pylist(), sets["n"].to_pylist(), strict=True)]
        rows = rows.sort_by([("band", "ascending"), ("block", "ascending"), ("asking", "ascending")])
        ids, part, asks = (rows[c].to_numpy() for c in ("doc_id", "component", "asks"))
        at = np.searchsorted(sets["id"].to_numpy(), ids)
        place = list(zip(*[rows[c].to_pylist() for c in ("band", "block", "asking")], strict=True))
        new = [i for i in range(1, len(ids)) if place[i] != place[i - 1]]
        out = []
        for a, b in zip([0, *new], [*new, len(ids)], strict=True):
            keys = [known[i] for i in at[a:b]]
            out += _link_block(part[a:b], asks[a:b], np.array([len(k) for k in keys]), np.concatenate(keys), percent)
        return lookup.table_of_rows(sorted(set(out)), "a bigint, b bigint")

    return link


def _meetings(placed: DataFrame, every: bool) -> DataFrame:
    """The documents (band, doc_id, component, n) of bands with several components, in the blocks where they meet.

    Those outside a band's largest component ask, in blocks numbered ``asking``;
    all are asked, in blocks numbered ``block``. With ``every`` each block that
    asks meets each that is asked, otherwise only the one with its own number.
    That is every pair of a band with one block, so ``every`` leaves such bands out.

    ``near`` is the member that comes first in one random order, for small bands.
    Copies share most of their bands and so their first member: where bands with
    the same one meet in one task, that task needs each copy's set only once.
    """
    order = F.struct(F.xxhash64("doc_id").alias("order"), "doc_id")
    parts = placed.groupBy("band", "component").agg(F.sum("n").alias("n"), F.min(order).alias("first"))
    bands = parts.groupBy("band").agg(
        F.count("*").alias("parts"), F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"), F.min("first")["doc_id"].alias("first")
    )
    blocks = lambda n: F.floor(n / BLOCK).cast("int") + 1
    bands = bands.where("parts > 1").select(
        "band", F.col("main.component").alias("main"), blocks(F.col("all")).alias("blocks"), blocks(F.col("all") - F.col("main.n")).alias("askings"),
        F.when(F.col("all") <= BLOCK // BANDS, F.col("first")).alias("near"),
    )
    bands = bands.where("blocks > 1") if every else bands
    rows = placed.join(bands, "band").withColumn("outside", F.col("component") != F.col("main"))
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    if not every:
        return rows.select("band", "doc_id", "component", F.col("outside").alias("asks"), place("blocks").alias("block"), F.lit(0).alias("asking"), "n", "near")
    meet = lambda asks, block, asking: F.struct(F.lit(asks).alias("asks"), block.alias("block"), asking.alias("asking"))
    asked = F.transform(upto("askings"), lambda k: meet(False, place("blocks"), k))
    asking = F.transform(upto("blocks"), lambda k: meet(True, k, place("askings")))
    others = F.filter(asked, lambda m: m["asking"] != place("askings"))  # where a document would meet itself, it only asks
    both = F.when(F.col("outside"), F.concat(others, asking)).otherwise(asked)
    return rows.select("band", "doc_id", "component", "n", "near", F.explode(both).alias("m")).select("band", "doc_id", "component", "m.*", "n", "near")


def near_duplicates(docs: DataFrame, size: int, threshold: float = 0.8) -> DataFrame:
    """The group of each document (doc_id, text) by similarity of its word shingles.

    Words lie between ASCII white space and A-Z counts as lower case. Two
    documents are linked if their shared shingles make up ``threshold`` of all
    that either has. Returns doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to. Texts that are null or have no words stand alone.
    """
    sketches = docs.select("doc_id", "text").mapInArrow(lambda b: _sketch(b, size), _SKETCH).checkpoint()
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first"))
    one = filled.join(classes, (filled["digest"] == classes["digest"]) & (filled["doc_id"] == classes["first"]), "left_semi")
    key = F.expr("transform(sequence(0, length(bands) div 8 - 1), i -> substring(bands, i * 8 + 1, 8))")
    bands = one.select("doc_id", F.explode(key).alias("band"))
    order = F.struct(F.xxhash64("doc_id").alias("order"), "doc_id")
    pivots = bands.groupBy("band").agg(F.min(order)["doc_id"].alias("pivot"), F.count("*").alias("members")).where("members > 1")
    banded = bands.join(pivots.drop("members"), "band").checkpoint()
    low = filled.select("doc_id", "low")
    side = lambda s: low.select(F.col("doc_id").alias(s), F.col("low").alias(f"low_{s}"))
    first = banded.where("pivot != doc_id").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    first = first.join(side("a"), "a").join(side("b"), "b").where(_alike(threshold)("low_a", "low_b"))
    first = first.groupBy("b").agg(F.min(F.struct(F.xxhash64("a").alias("order"), "a"))["a"].alias("a"))
    members = banded.select("doc_id").distinct()
    sets = docs.select("doc_id", "text").join(members, "doc_id", "left_semi").mapInArrow(lambda b: _sets(b, size), "doc_id bigint, n int, keys binary").checkpoint()
    joined = components(_confirm(first, sets, threshold)).withColumnRenamed("id", "doc_id")
    groups = sets.select("doc_id", "n").join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    for every in (False, True):  # meeting in one block each connects most of a large band; then no candidate of it is left out
        meetings = _meetings(banded.select("band", "doc_id").join(groups, "doc_id"), every).checkpoint()
        tasks = meetings.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // TASK + 1
        place = F.when(F.col("near").isNotNull(), F.xxhash64("near")).otherwise(F.xxhash64("band", "block", "asking"))
        dealt = meetings.withColumn("task", F.pmod(place, F.lit(tasks)))
        needed = dealt.select(F.col("task").alias("to"), F.col("doc_id").alias("id")).distinct().join(sets.withColumnRenamed("doc_id", "id"), "id")
        met = dealt.groupBy("task").cogroup(needed.groupBy("to"))
        parts = components(met.applyInArrow(_link_blocks(round(threshold * 100)), "a bigint, b bigint")).toDF("component", "whole")
        groups = groups.join(parts, "component", "left").select("doc_id", "n", F.coalesce("whole", "component").alias("component")).checkpoint()
    groups = groups.select(F.col("doc_id").alias("first"), "component")
    grouped = classes.join(groups, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sketches.join(grouped, "digest", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates by four-word shingles; the first of each group is kept."""
    groups = near_duplicates(read_table(spark, folder, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
