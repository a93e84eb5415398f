"""Remove passages that an earlier document has, byte for byte.

A passage is a string of PASSAGE bytes. Those that may repeat are found first:
each has an anchor, the shorter string in it with the smallest hash, so equal
passages have equal anchors, and only segments around anchors of two documents
go on. Their suffixes are then sorted by bucket-pointer refinement: suffixes start
in buckets of equal first bytes, and each bucket is sorted by the buckets of the
positions further on, whose latest state is used again in every pass. Suffixes that
still share a bucket when PASSAGE bytes are compared are equal passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm import lookup
from reelmood.sources.tables import read_table

PASSAGE, ANCHOR = 50, 20
#: Passages of a segment: as many as can share one anchor.
LONGEST = PASSAGE - ANCHOR + 1
#: Bytes of text that are hashed at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ASKED = "batch int, part int, n int, keys binary, many binary"
_SHARED = "batch int, part int, n int, shared binary"
_SEGMENTS = "batch int, part int, n int, keys binary, anchors binary, docs binary, sizes binary, text binary"
_MASKS = "batch int, n int, keys binary, masks binary"
_KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, spans binary, kept binary"


def _hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 1, 2, 4, ... 32 bytes, by their start."""
    out = {1: lookup.mixed(np.arange(1, 257, dtype=np.uint64))[data]}
    for size in (1, 2, 4, 8, 16):
        short = out[size]
        out[2 * size] = short[:-size] * (_FACTOR + np.uint64(2 * size)) + short[size:]
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _segments_of(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor, none across texts: start, number of passages, anchor and a hash of the segment."""
    n = len(data) - PASSAGE + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    by_size = _hashes(data)
    anchor = by_size[16][: len(data) - ANCHOR + 1] * _FACTOR + by_size[4][16:]
    anchor = _smallest((anchor ^ (anchor >> np.uint64(31))) * _FACTOR, LONGEST)[:n]
    passage = by_size[32][:n] * _FACTOR + by_size[32][PASSAGE - 32 :][:n]
    ends = np.cumsum(sizes)
    border = np.zeros(n + 1, dtype=bool)
    border[0] = border[n] = True
    border[1:n] = anchor[1:] != anchor[:-1]
    outside = np.maximum(ends - PASSAGE + 1, ends - sizes)
    border[outside[outside <= n]] = True
    border[ends[ends <= n]] = True
    start = np.flatnonzero(border[:-1])
    count = np.diff(np.flatnonzero(border))
    text = np.searchsorted(ends, start, "right")
    inside = start + PASSAGE <= ends[text]
    start, count = start[inside], count[inside]
    if (count > LONGEST).any():  # the same bytes over and over
        pieces = -(-count // LONGEST)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, count = np.repeat(start, pieces) + nth * LONGEST, np.minimum(np.repeat(count, pieces) - nth * LONGEST, LONGEST)
    key = lookup.mixed(passage[start] + lookup.mixed(passage[start + count - 1] + count.astype(np.uint64)))
    return start, count, anchor[start], key


class _Batch:
    """The texts of a batch, in order of doc_id, as one run of bytes, with their segments."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by("doc_id")
        texts = pc.fill_null(docs["text"].combine_chunks(), b"").cast(pa.large_binary())
        self.ids = docs["doc_id"].to_numpy()
        self.sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.data = np.frombuffer(b"".join(texts.to_pylist()), dtype=np.uint8)
        self.ends = np.cumsum(self.sizes)
        chunk = self.ends // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(self.ids)]
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            begin, end = self.ends[a] - self.sizes[a], self.ends[b - 1]
            start, *rest = _segments_of(self.data[begin:end], self.sizes[a:b])
            found.append((start + begin, *rest))
        self.start, self.count, self.anchor, self.key = (np.concatenate(x) for x in zip(*found, strict=True))
        self.doc = self.ids[np.searchsorted(self.ends, self.start, "right")]


def _ask(parts: int) -> Callable[[pa.Table], pa.Table]:
    """The different anchors of a batch, each with whether two of its documents have it."""

    def ask(docs: pa.Table) -> pa.Table:
        batch = _Batch(docs)
        order = np.argsort(batch.anchor, kind="stable")
        anchor, doc = batch.anchor[order], batch.doc[order]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
        last = np.append(first[1:], len(anchor))[: len(first)] - 1
        keys, many = anchor[first], doc[first] != doc[last]
        at = docs["batch"][0].as_py()
        rows = [(at, part, s.stop - s.start, lookup.pack_keys(keys[s]), np.packbits(many[s]).tobytes()) for part, s in lookup.by_owner(keys, parts)]
        return lookup.table_of_rows(rows, _ASKED)

    return ask


def _bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=n).astype(bool)


def _find_shared(asked: pa.Table) -> pa.Table:
    """Tell each batch which of its anchors two documents have, here or in all batches together."""
    rows = asked.to_pylist()
    _, which = np.unique(np.concatenate([lookup.unpack_keys(r["keys"], r["n"]) for r in rows]), return_inverse=True)
    docs = np.bincount(which, 1 + np.concatenate([_bits(r["many"], r["n"]) for r in rows]))
    shared = np.split((docs > 1)[which], np.cumsum([r["n"] for r in rows])[:-1])
    return lookup.table_of_rows([(r["batch"], r["part"], r["n"], np.packbits(s).tobytes()) for r, s in zip(rows, shared, strict=True)], _SHARED)


def _send(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The different segments around shared anchors, each from its first document, to the parts that own the anchors."""

    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows or not answers.num_rows:
            return lookup.table_of_rows([], _SEGMENTS)
        batch = _Batch(docs)
        shared = np.concatenate([_bits(r["shared"], r["n"]) for r in sorted(answers.to_pylist(), key=lambda r: r["part"])])
        anchors = np.unique(batch.anchor)
        mine = np.flatnonzero(shared[np.searchsorted(anchors, batch.anchor)])
        _, first = np.unique(batch.key[mine], return_index=True)
        mine = mine[first]
        mine = mine[np.argsort(batch.anchor[mine], kind="stable")]
        rows = []
        for part, s in lookup.by_owner(batch.anchor[mine], parts):
            m = mine[s]
            size = batch.count[m] + PASSAGE - 1
            text = batch.data[np.arange(size.sum()) + np.repeat(batch.start[m] - (np.cumsum(size) - size), size)]
            packed = (batch.key[m].tobytes(), lookup.pack_keys(batch.anchor[m]), batch.doc[m].tobytes(), batch.count[m].astype(np.uint8).tobytes(), text.tobytes())
            rows.append((docs["batch"][0].as_py(), part, len(m), *packed))
        return lookup.table_of_rows(rows, _SEGMENTS)

    return send


def refine_buckets(text: np.ndarray, length: int) -> np.ndarray:
    """A number for each position, equal for two of them if and only if their next ``length`` bytes are (8 or more).

    A position's number points to where its bucket begins among the sorted
    suffixes. Only buckets that still have two members are sorted again.
    """
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    first = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i : i + len(text)]
    _, which, count = np.unique(first, return_inverse=True, return_counts=True)
    pointer = (np.cumsum(count) - count)[which]
    crowded = np.flatnonzero(count[which] > 1)
    depth = 8
    while depth < length and len(crowded):
        step = min(depth, length - depth)
        later = np.append(pointer, np.zeros(step, dtype=np.int64))[crowded + step]
        order = np.lexsort((later, pointer[crowded]))
        member, bucket, later = crowded[order], pointer[crowded][order], later[order]
        new_bucket = np.append(True, bucket[1:] != bucket[:-1])
        new = new_bucket | np.append(True, later[1:] != later[:-1])
        place = np.arange(len(member))
        begin, bucket_begin = np.maximum.accumulate(np.where(new, place, 0)), np.maximum.accumulate(np.where(new_bucket, place, 0))
        pointer[member] = bucket + begin - bucket_begin
        alone = new & np.append(new[1:], True)
        crowded, depth = member[~alone], depth + step
    return pointer


def _seen_before(text: np.ndarray, begin: np.ndarray, count: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Bits that tell which passages of each segment also lie in a segment of an earlier document."""
    size = count + PASSAGE - 1
    base = np.cumsum(size) - size
    pointer = refine_buckets(text[np.arange(size.sum()) + np.repeat(begin - base, size)], PASSAGE)
    owner = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    passage = pointer[base[owner] + nth]
    earliest = np.full(len(pointer), np.iinfo(np.int64).max)
    np.minimum.at(earliest, passage, docs[owner])
    seen = earliest[passage] < docs[owner]
    return np.bincount(owner, np.where(seen, 2.0**nth, 0.0), minlength=len(count)).astype(np.uint32)


def _compare(segments: pa.Table) -> pa.Table:
    """For each segment, which of its passages a document before its own has, as bits."""
    rows = segments.to_pylist()
    joined = lambda c, kind: np.concatenate([np.frombuffer(r[c], dtype=kind) for r in rows])
    keys, docs, counts = joined("keys", np.uint64), joined("docs", np.int64), joined("sizes", np.uint8).astype(np.int64)
    text = joined("text", np.uint8)
    size = counts + PASSAGE - 1
    begin = np.cumsum(size) - size
    order = np.lexsort((docs, keys))  # equal segments are compared once, for their first document
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    one = order[new]
    anchors = np.concatenate([lookup.unpack_keys(r["anchors"], r["n"]) for r in rows])[one]
    copies = np.empty(len(keys), dtype=np.int64)
    copies[order] = np.cumsum(new) - 1
    mask = np.zeros(len(one), dtype=np.uint32)
    _, which, meet = np.unique(anchors, return_inverse=True, return_counts=True)
    met = np.flatnonzero(meet[which] > 1)  # a segment that is alone at its anchor shares no passage
    if len(met):
        mask[met] = _seen_before(text, begin[one[met]], counts[one[met]], docs[one[met]])
    every = (2.0**counts - 1).astype(np.uint32)
    masks = np.where(docs > docs[one][copies], every, mask[copies])
    out, at = [], 0
    for r in rows:
        s = slice(at, at := at + r["n"])
        hit = masks[s] > 0
        out.append((r["batch"], int(hit.sum()), keys[s][hit].tobytes(), masks[s][hit].tobytes()))
    return lookup.table_of_rows(out, _MASKS)


def _spans(removed: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def _cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Take repeated passages out of the batch's texts."""
    if not docs.num_rows:
        return lookup.table_of_rows([], _KEPT)
    batch = _Batch(docs)
    change = np.zeros(len(batch.data) + 1, dtype=np.int32)
    if len(batch.key):
        rows = answers.to_pylist()
        keys = np.concatenate([np.zeros(1, dtype=np.uint64), *[np.frombuffer(r["keys"], dtype=np.uint64) for r in rows]])
        masks = np.concatenate([np.zeros(1, dtype=np.uint32), *[np.frombuffer(r["masks"], dtype=np.uint32) for r in rows]])
        order = np.argsort(keys, kind="stable")
        different, first, which = np.unique(batch.key, return_index=True, return_inverse=True)
        at = order[np.minimum(np.searchsorted(keys[order], different), len(keys) - 1)]
        told = np.where(keys[at] == different, masks[at], np.uint32(0))
        mask = np.where(batch.doc > batch.doc[first][which], np.uint32(2**LONGEST - 1), told[which])
        gone = np.flatnonzero(mask)
        bits = (mask[gone, None] >> np.arange(LONGEST, dtype=np.uint32)) & 1 > 0
        segment, nth = np.nonzero(bits & (np.arange(LONGEST) < batch.count[gone, None]))
        start = batch.start[gone[segment]] + nth
        change[start] = 1  # a passage has one place, so none starts twice
        np.subtract.at(change, start + PASSAGE, 1)
    removed = np.cumsum(change[:-1]) > 0
    out = []
    for doc, size, end in zip(batch.ids.tolist(), batch.sizes.tolist(), batch.ends.tolist(), strict=True):
        gone = removed[end - size : end]
        spans = np.array(list(_spans(gone)), dtype=np.int64)
        out.append((doc, size, int(gone.sum()), len(spans), spans.tobytes(), batch.data[end - size : end][~gone].tobytes()))
    return lookup.table_of_rows(out, _KEPT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out each byte of a text (doc_id, text) in a passage that also starts in a document with a smaller doc_id.

    Texts are judged as they came, and passages lie in one text. Returns doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes), spans (their starts and
    ends as pairs of 64-bit numbers) and kept (the other bytes). A null text is
    empty. Rows with the same doc_id take nothing from each other. The texts are
    shuffled once; anchors and segments that occur everywhere travel once a batch.
    """
    batches = lookup.batch_count(docs)
    dealt = docs.select("doc_id", F.col("text").cast("binary").alias("text"), lookup.batch_of(batches).alias("batch")).repartition("batch")
    groups = dealt.groupBy("batch")
    shared = groups.applyInArrow(_ask(batches), _ASKED).groupBy("part").applyInArrow(_find_shared, _SHARED)
    segments = groups.cogroup(shared.groupBy("batch")).applyInArrow(_send(16 * batches), _SEGMENTS)
    masks = segments.groupBy("part").applyInArrow(_compare, _MASKS)
    return groups.cogroup(masks.groupBy("batch")).applyInArrow(_cut, _KEPT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document, as sizes and a digest."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
