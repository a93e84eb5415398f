"""Range-partition documents into shards of near-equal size with sampled splitters.

Splitters come from a sample in which a record's chance grows with its size, so
the ranges between them hold about the same bytes. Ranges that turn out too
full are sampled again and subdivided. Exact sizes of all records then decide
where one shard ends and the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.sources.tables import read_table

#: Samples that each range between two splitters stands for.
SAMPLES_PER_RANGE = 32
#: Records that a range should hold at most on average; each range is sorted by one task.
ROWS_PER_RANGE = 500_000
#: How far a range may exceed the mean size before it is subdivided.
OVERFULL = 2.0


def _draw(records: DataFrame, per_byte: float, seed: int) -> DataFrame:
    """Keys of a size-weighted sample; ``n`` is how often a record is drawn. Repeatable, as it hashes the id."""
    chance = F.pmod(F.xxhash64("key", "id", F.lit(seed)), F.lit(2**40)) / F.lit(float(2**40))
    return records.withColumn("n", F.floor(F.col("size") * per_byte + chance)).where("n > 0").select("key", "id", "n")


def _quantiles(sample: pd.DataFrame, parts: int) -> list[tuple[int, int]]:
    """Keys that cut a sample into parts of equal weight."""
    if sample.empty or parts < 2:
        return []
    sample = sample.sort_values(["key", "id"])
    weight = sample["n"].cumsum().to_numpy()
    at = np.searchsorted(weight, weight[-1] * np.arange(1, parts) / parts)
    return list(sample.iloc[np.unique(at)][["key", "id"]].itertuples(index=False, name=None))


def _assign(records: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """Add ``range``: how many splitters are at or below the record's (key, id)."""
    keys = np.array([k for k, _ in splitters], dtype=np.int64)
    ids = np.array([i for _, i in splitters], dtype=np.int64)

    @F.pandas_udf("int")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for key, row in batches:
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            for k in np.unique(low[high > low]):
                same = (low == k) & (high > low)
                low[same] += np.searchsorted(ids[k : high[same][0]], row[same], "right")
            yield pd.Series(low.astype(np.int32))

    return records.withColumn("range", place("key", "id"))


def _ranges(records: DataFrame, parts: int, total: int, seed: int) -> tuple[DataFrame, pd.DataFrame]:
    """Records with their range, and rows and bytes of each range."""
    per_byte = parts * SAMPLES_PER_RANGE / max(total, 1)
    splitters = _quantiles(_draw(records, per_byte, seed).toPandas(), parts)
    while True:
        placed = _assign(records, splitters)
        sizes = placed.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).toPandas().sort_values("range")
        full = sizes[(sizes["bytes"] > OVERFULL * total / parts) & (sizes["rows"] > OVERFULL)]
        again = _draw(placed.where(F.col("range").isin([int(r) for r in full["range"]])), 4 * per_byte, seed + len(splitters) + 1)
        fresh: set[tuple[int, int]] = set()
        if len(full):
            sample = _assign(again, splitters).toPandas()
            for r, size in zip(full["range"], full["bytes"], strict=True):
                fresh |= set(_quantiles(sample[sample["range"] == r], int(np.ceil(size * parts / max(total, 1)))))
        if not fresh - set(splitters):
            return placed, sizes
        splitters = sorted(fresh | set(splitters))


def shard_by_size(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Each document's shard and its slot in it, so that shards hold near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text and one more), text_crc32,
    shard (0 to shards - 1) and slot (0, 1, ... in each shard). Documents go by
    a hash of their text, then by id, so copies stay together unless a border
    falls between them; shards differ by about one document's size. A null text
    has size 1 and the checksum of an empty text. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        F.col("doc_id").alias("id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).checkpoint()
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    placed, sizes = _ranges(records, max(8 * shards, rows // ROWS_PER_RANGE), total, seed)
    sizes["rows_before"] = sizes["rows"].cumsum() - sizes["rows"]
    sizes["bytes_before"] = sizes["bytes"].cumsum() - sizes["bytes"]
    starts = docs.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in sizes[["range", "rows_before", "bytes_before"]].itertuples(index=False)],
        "range int, rows_before bigint, bytes_before bigint",
    )
    order = Window.partitionBy("range").orderBy("key", "id")
    before = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    numbered = (
        placed.join(starts, "range")
        .withColumn("place", F.col("rows_before") + F.row_number().over(order) - 1)
        .withColumn("shard", F.floor((before + F.col("size") / 2) * shards / max(total, 1)).cast("int"))
        .select("id", "size", "text_crc32", "shard", "place")
        .checkpoint()
    )
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(first, "shard").select(
        F.col("id").alias("doc_id"), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("bigint").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes; adding a shard moves borders, so grown_shard is null."""
    return shard_by_size(read_table(spark, folder, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
