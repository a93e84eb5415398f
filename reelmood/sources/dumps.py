"""Movie dump files read line by line.

Two layouts exist: ``.ndjson`` files hold one movie document per line, and
``.json`` files hold a JSON array written one element per line (a ``[``
line, ``{...},`` lines, a last element without comma, and ``]``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions import jsondoc as J

LINE_SCHEMA = "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING"


def ndjson_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_path").endswith(".ndjson"))


def array_dump_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_path").endswith(".json"))


def repaired_line(line: Column | str) -> Column:
    """Drop trailing white space, then one trailing comma and the white space before it."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"\s+$", ""), r"\s*,$", "")


def repair_array_dump(lines: DataFrame) -> DataFrame:
    """Array-dump lines turned into NDJSON lines; bracket and empty lines are dropped.

    A line that is still not valid JSON is kept unchanged.
    """
    fixed = array_dump_lines(lines).select("file_path", "line_no", repaired_line("line").alias("line"))
    return fixed.where(~F.col("line").isin("", "[", "]"))


def first_lines(repaired: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` lines of each file by line number, with ``rank`` from 1.

    ``row_number() <= n`` lets Spark put a per-file group limit on the map
    side, so at most ``n`` rows per file and task reach the shuffle even when
    one file holds most of the lines.
    """
    w = Window.partitionBy("file_path").orderBy("line_no")
    ranked = repaired.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("file_path", "line_no", F.col("rank").cast("int"), "line")


def classify_ndjson(lines: DataFrame) -> DataFrame:
    """Non-blank NDJSON lines with ``accepted`` (one JSON object) and the movie id if whole."""
    kept = ndjson_lines(lines).where(~J.is_blank("line"))
    parsed = J.with_document(kept, "line")
    return parsed.select(
        *[c for c in kept.columns],
        F.col("doc").isNotNull().alias("accepted"),
        F.when(J.is_whole_int(F.col("doc"), "$.id"), F.variant_get("doc", "$.id", "int")).alias("movie_id"),
    )


def read_ndjson_files(spark, path: str) -> DataFrame:
    """NDJSON files read line by line (splittable, so large files spread over many tasks).

    Returns non-blank lines as ``file_path, line``; pass them to
    ``operators.movies.with_documents`` (as ``msg_value``) to type and check them.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return lines.where(~J.is_blank("line"))
