"""The labelled review corpus: one review text per file.

Files live under ``corpus/<train|test>/<pos|neg|unsup>/`` at any depth. The
folder gives the split and the label (``unsup`` is unlabelled). Empty files
and files or folders whose name starts with ``.`` or ``_`` are skipped, as
Spark's own file listing skips them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAYOUT = r"^corpus/(train|test)/(pos|neg|unsup)/(.+)$"
_HIDDEN = r"(^|/)[._][^/]*$|(^|/)[._][^/]*/"


def clean_text(body: Column | str) -> Column:
    """Bytes decoded as UTF-8 with invalid sequences and U+FFFD removed."""
    b = F.col(body) if isinstance(body, str) else body
    return F.replace(F.make_valid_utf8(b.cast("string")), F.lit("�"), F.lit(""))


def corpus_files(review_corpus: DataFrame) -> DataFrame:
    """Corpus files with ``split`` and ``folder`` (pos, neg or unsup), skipping hidden and empty files."""
    split = F.regexp_extract("file_path", _LAYOUT, 1)
    folder = F.regexp_extract("file_path", _LAYOUT, 2)
    rest = F.regexp_extract("file_path", _LAYOUT, 3)
    keep = (split != "") & ~rest.rlike(_HIDDEN) & (F.length("body") > 0)
    return review_corpus.where(keep).select("doc_id", split.alias("split"), folder.alias("folder"), "body")


def labelled_documents(review_corpus: DataFrame) -> DataFrame:
    """``doc_id, split, label, text`` for files in ``pos`` and ``neg`` folders."""
    files = corpus_files(review_corpus).where(F.col("folder").isin("pos", "neg"))
    label = F.when(F.col("folder") == "pos", F.lit("positive")).otherwise(F.lit("negative"))
    return files.select("doc_id", "split", label.alias("label"), clean_text("body").alias("text"))


def unlabelled_documents(review_corpus: DataFrame) -> DataFrame:
    """``doc_id, split, text`` for files in ``unsup`` folders."""
    files = corpus_files(review_corpus).where(F.col("folder") == "unsup")
    return files.select("doc_id", "split", clean_text("body").alias("text"))


def read_corpus_files(spark, root: str) -> DataFrame:
    """Corpus files from disk with the corpus table's columns.

    ``root`` is the folder that holds ``corpus/``; ``file_path`` is relative to
    it and ``doc_id`` is a 64-bit hash of that path. Spark's binary file source
    lists the tree recursively and skips hidden and ``_`` files itself.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/corpus")
    rel = F.regexp_extract("path", r"(corpus/.*)$", 1)
    return files.select(
        F.xxhash64(rel).alias("doc_id"), rel.alias("file_path"), F.col("content").alias("body"), F.col("modificationTime").alias("modified_at")
    )
