"""Jobs that replay movie dump files onto the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.session import run_dir
from reelmood.sources import dumps as D
from reelmood.sources.tables import read_table
from reelmood.sources.topics import publish_to_landing


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "dump_lines")


def publish_movies_from_ndjson_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Publish accepted NDJSON dump lines to a new landing, write the others with a reason, and return each line's outcome."""
    out = run_dir(spark, "ndjson-dump")
    replay_ndjson_dump(_lines(spark, tables), f"{out}/topic", f"{out}/rejected")
    return D.classify_ndjson(_lines(spark, tables)).select("line_id", "file_path", "line_no", "accepted", "movie_id")


def convert_array_dump_to_ndjson(spark: SparkSession, tables: str) -> DataFrame:
    """Repair array-dump lines into NDJSON, write one text file per input file, and return the lines."""
    repaired = D.repair_array_dump(_lines(spark, tables))
    write_ndjson_files(repaired, f"{run_dir(spark, 'array-dump')}/files")
    return repaired


def publish_dump_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the first hundred repaired documents of each array dump file to a new landing, and return them."""
    replay_dump_slice(_lines(spark, tables), f"{run_dir(spark, 'dump-slice')}/topic")
    return D.first_lines(D.repair_array_dump(_lines(spark, tables)), 100)


# DuckDB statements of the array-dump repairs over ``dump_lines``, used as cross-checks.
CONVERT_ARRAY_DUMP_TO_NDJSON_SQL = r"""
SELECT file_path, line_no, line
FROM (
  SELECT file_path, line_no, regexp_replace(regexp_replace(line, '\s+$', ''), '\s*,$', '') AS line
  FROM dump_lines
  WHERE file_path LIKE '%.json'
) AS fixed
WHERE line NOT IN ('', '[', ']')
"""

PUBLISH_DUMP_SLICE_SQL = r"""
SELECT file_path, line_no, CAST(rank AS INTEGER) AS rank, line
FROM (
  SELECT file_path, line_no, line, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rank
  FROM (
    SELECT file_path, line_no, regexp_replace(regexp_replace(line, '\s+$', ''), '\s*,$', '') AS line
    FROM dump_lines
    WHERE file_path LIKE '%.json'
  ) AS fixed
  WHERE line NOT IN ('', '[', ']')
) AS ranked
WHERE rank <= 100
"""


def replay_ndjson_dump(lines: DataFrame, landing: str, rejected: str) -> None:
    """Publish accepted NDJSON lines unchanged to a topic landing; write the others with a reason.

    A line repeated in the files is published each time. Lines keep their
    file order in the offsets they receive.
    """
    classified = D.classify_ndjson(lines).cache()
    accepted = classified.where("accepted").select("file_path", "line_no", F.col("line").alias("document"))
    publish_to_landing(accepted.withColumn("_order", F.struct("file_path", "line_no")), landing, "document", "_order")
    bad = classified.where(~F.col("accepted")).select(
        "line_id", "file_path", "line_no", F.lit("not_one_json_object").alias("reason"), "line"
    )
    bad.write.mode("append").parquet(rejected)
    classified.unpersist()


def write_ndjson_files(repaired: DataFrame, out: str) -> None:
    """Write repaired lines as one NDJSON text file per input file, in line order, to a new folder.

    Lines are hash-partitioned by file and sorted within each partition, and
    the output is partitioned by a file key, so each input file becomes one
    text file without any single task handling other files' lines.
    """
    keyed = repaired.withColumn("file", F.regexp_replace("file_path", r"\.json$", ".ndjson"))
    (
        keyed.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
        .write.partitionBy("file")
        .text(out)
    )


def replay_dump_slice(lines: DataFrame, landing: str, n: int = 100) -> None:
    """Publish the first ``n`` repaired lines of each array dump file to a topic landing."""
    sliced = D.first_lines(D.repair_array_dump(lines), n)
    publish_to_landing(sliced.withColumn("_order", F.struct("file_path", "line_no")), landing, "line", "_order")
