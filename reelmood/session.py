"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder). Jobs that must cut lineage or keep streaming state write below
    it, so an executor can be lost without losing that data.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for what one run of a job publishes or writes."""
    return f"{shared_dir(spark)}/reelmood/runs/{job}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path in its form."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def content_key(table: DataFrame) -> str:
    """A digest of a table's files by path, size and time, which changes when a file is replaced in place."""
    known = []
    for name in sorted(table.inputFiles()):
        fs, hpath = file_system(table.sparkSession, name)
        status = fs.getFileStatus(hpath)
        known.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(known).encode()).hexdigest()[:16]


def local_session(app: str = "reelmood", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def code_fingerprint() -> str:
    """Short digest of this library's source, to key derived state to the code that made it.

    Jobs that keep results between runs (saved models, drained streams) put
    this in their folder names, so a changed library never reuses results
    computed by an older version.
    """
    import pathlib

    root = pathlib.Path(__file__).resolve().parent
    h = hashlib.sha256()
    for p in sorted(root.rglob("*.py")):
        h.update(str(p.relative_to(root)).encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]
