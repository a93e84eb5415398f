"""Look up many keys of many texts in tables that are spread over the cluster.

Documents are dealt to batches. A batch sends its different keys, sorted and
packed, to the parts that own them, and gets the answers back in the same order.
So one row carries thousands of keys, and a key that occurs everywhere is sent
once a batch, not once an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
#: Bytes of text in a batch.
BATCH_BYTES = 8 << 20


def table(columns: Iterable[Iterable[object]], schema: str) -> pa.Table:
    """Columns as an Arrow table of a schema like "batch int, keys binary"."""
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array(values, _TYPES[kind]) for (name, kind), values in zip(fields, columns, strict=True)})


def table_of_rows(rows: list[tuple], schema: str) -> pa.Table:
    return table(zip(*rows, strict=True) if rows else [[]] * len(schema.split(", ")), schema)


def small_batches(batches: Iterable[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches cut to about ``most`` bytes of text each, as copies: string kernels misread long slices."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield batch.take(pa.array(np.arange(a, b)))


def batch_count(docs: DataFrame) -> int:
    """Batches that hold BATCH_BYTES of text each on average."""
    return docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // BATCH_BYTES + 1


def batch_of(batches: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")


def squeeze(values: np.ndarray) -> bytes:
    """An array as compressed bytes: all first bytes of its numbers, then all second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unsqueeze(data: bytes, count: int, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    if not count:
        return np.zeros(0, dtype=dtype)
    planes = np.frombuffer(pa.decompress(data, count * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys by their distances."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(unsqueeze(data, count, np.uint64), dtype=np.uint64)


def by_owner(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Where in sorted keys each part's begin and end; parts own equal ranges of keys."""
    starts = np.array([part * 2**64 // parts for part in range(1, parts)], dtype=np.uint64)
    edges = np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]])
    for part in np.flatnonzero(np.diff(edges)):
        yield int(part), slice(edges[part], edges[part + 1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (an invertible mix of shifts and products)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def lower_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space with A-Z in lower case, and how many each text has; a null text has none."""
    return split_words(pc.ascii_lower(texts))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space, and how many each text has; a null text has none."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat = words.flatten()
    filled = pc.not_equal(flat, "")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    counts = np.bincount(text[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return flat.filter(filled).dictionary_encode(), counts


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of every word."""
    import pandas as pd

    different = np.array(words.dictionary.to_pylist(), dtype=object)
    hashes = pd.util.hash_array(different, categorize=False) if len(different) else np.zeros(0, dtype=np.uint64)
    return hashes[words.indices.to_numpy()]
