"""From raw documents to encoded training text, one stage after another.

Each stage reads what the one before wrote. All but the last return documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelmood.llm import identifiers, minhash, mixture, outliers, pieces
from reelmood.session import shared_dir
from reelmood.sources.tables import read_table

#: Words in a shingle for near duplicates, and the share of all tokens that the mixture takes.
SHINGLE, SHARE = 5, 0.8


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = outliers.judge_documents(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    copies = minhash.near_duplicates(docs, SHINGLE).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return identifiers.mask_identifiers(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by the target weights of kinds of text, languages and sources, each once at most."""
    return mixture.mix(docs, SHARE, 1, mixture.TARGETS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each document, by the BPE model in the folder that TOKENIZER_DIR names."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. What each wrote stays below the shared folder, in a folder of this run."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
