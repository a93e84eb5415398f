"""Idempotent micro-batch outputs for Structured Streaming jobs.

Every writer here is a ``foreachBatch`` function. Micro-batch ``N`` is
written to a fresh folder ``<out>/batch_id=N/attempt=<id>``; when the write
has finished, a marker ``<out>/_commits/batch_id=N/attempt=<id>`` records it.
If Spark replays batch ``N`` after a failure (it does so with the same id,
from the checkpoint), the writer sees the marker and writes nothing; an
attempt that died half-way has no marker and is never read. Nothing is
overwritten, and only a snapshot writer deletes: its own older snapshots.

Readers rebuild the current table from the committed attempts:

* ``read_appended`` reads every batch (append-only archives);
* ``latest_snapshot`` reads only the newest batch (complete snapshots);
* ``merged_latest`` keeps, per key, the row of the newest batch that touched
  the key (a merge-on-read table for update-mode streams).

Batch jobs use the same write-once scheme with a single batch ``0`` for the
tables they share within a run (the movie, raw-record and corpus term
tables) and for saved models.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.session import file_system, path_exists

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"
COMMITS = "_commits"
KEPT_SNAPSHOTS = 3


def is_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    return path_exists(spark, f"{out.rstrip('/')}/{COMMITS}/{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, out: str, batch_id: int, fmt: str = "parquet", skip_empty: bool = True) -> str | None:
    """Write this batch once; a replayed batch writes nothing. Returns the attempt if it wrote.

    An empty batch is skipped too, unless it is the first: then its columns are
    written, so that an output without rows can be read.
    """
    spark = df.sparkSession
    out = out.rstrip("/")
    if is_committed(spark, out, batch_id):
        return None
    if skip_empty and committed_attempts(spark, out) and df.isEmpty():
        return None
    attempt = "a" + uuid.uuid4().hex
    df.write.format(fmt).save(f"{out}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}")
    spark.createDataFrame([(attempt,)], "committed string").write.parquet(
        f"{out}/{COMMITS}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}"
    )
    return attempt


def batch_files(out: str) -> str:
    """A pattern of the folders that hold an output's rows, for a stream that reads it as its source.

    After a crash a batch may have two attempts; such a stream sees both, so it must tell copies by a key.
    """
    return f"{out.rstrip('/')}/{BATCH_COL}=*/{ATTEMPT_COL}=*"


def committed_folder(spark: SparkSession, out: str, batch_id: int) -> str:
    """The folder with the rows of one committed batch, for a stream that reads that batch alone as its source."""
    return f"{out.rstrip('/')}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={committed_attempts(spark, out)[batch_id]}"


def _remove_attempt(spark: SparkSession, out: str, batch_id: int, attempt: str) -> None:
    """Delete one written attempt, its marker first, and the folders that it leaves empty."""
    for base in (f"{out.rstrip('/')}/{COMMITS}", out.rstrip("/")):
        fs, batch = file_system(spark, f"{base}/{BATCH_COL}={batch_id}")
        fs.delete(file_system(spark, f"{base}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}")[1], True)
        if not fs.listStatus(batch):
            fs.delete(batch, False)


def snapshot_writer(out: str, order_by: list | None = None, limit: int | None = None, ranked: bool = False):
    """foreachBatch function that publishes the whole (complete-mode) result of every batch.

    ``ranked`` numbers the rows of a limited series from 1. Of the snapshots
    that this writer wrote, the newest few stay, for readers that still use them.
    """
    written = []

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        snap = df.orderBy(*order_by) if order_by else df
        if limit is not None:
            snap = snap.limit(limit).coalesce(1)
        if ranked:
            snap = snap.select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
        attempt = write_batch(snap, out, batch_id, skip_empty=False)
        df.unpersist()
        if attempt:
            written.append((batch_id, attempt))
        while len(written) > KEPT_SNAPSHOTS:
            _remove_attempt(df.sparkSession, out, *written.pop(0))

    return write


def append_writer(out: str, fmt: str = "parquet"):
    """foreachBatch function that appends each non-empty batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        write_batch(df, out, batch_id, fmt)
        df.unpersist()

    return write


def committed_attempts(spark: SparkSession, out: str) -> dict:
    """``{batch_id: attempt}`` of the committed batches, from the commit markers' folder names.

    This is a file-system listing on the driver (no Spark job): one glob over
    the marker folders, one entry per committed batch.
    """
    fs, hpath = file_system(spark, f"{out.rstrip('/')}/{COMMITS}/{BATCH_COL}=*/{ATTEMPT_COL}=*")
    statuses = fs.globStatus(hpath) or []
    chosen = {}
    for st in statuses:
        attempt_dir = st.getPath()
        attempt = attempt_dir.getName().split("=", 1)[1]
        batch = int(attempt_dir.getParent().getName().split("=", 1)[1])
        chosen[batch] = min(attempt, chosen.get(batch, attempt))
    return chosen


def read_appended(spark: SparkSession, out: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All committed batches of an output, with their ``batch_id``.

    The committed (batch, attempt) pairs become a filter on partition values,
    so only committed attempt folders are listed and scanned.
    """
    out = out.rstrip("/")
    chosen = committed_attempts(spark, out)
    if not chosen:
        if schema:
            return spark.createDataFrame([], schema).withColumn(BATCH_COL, F.lit(None).cast("int"))
        return spark.createDataFrame([], f"{BATCH_COL} int")
    keys = [f"{b}/{a}" for b, a in chosen.items()]
    data = spark.read.format(fmt).load(out)
    committed = F.concat_ws("/", F.col(BATCH_COL).cast("string"), F.col(ATTEMPT_COL)).isin(keys)
    return data.where(committed).drop(ATTEMPT_COL)


def read_batch(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The committed rows of one batch."""
    return read_appended(spark, out).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete snapshot written by ``snapshot_writer``."""
    chosen = committed_attempts(spark, out)
    newest = max(chosen)
    return spark.read.parquet(f"{out.rstrip('/')}/{BATCH_COL}={newest}/{ATTEMPT_COL}={chosen[newest]}")


def merged_latest(spark: SparkSession, out: str, keys: list) -> DataFrame:
    """Per key, the row from the newest batch that updated it (merge-on-read)."""
    df = read_appended(spark, out)
    others = [c for c in df.columns if c not in keys and c != BATCH_COL]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*keys, "_row.*")
