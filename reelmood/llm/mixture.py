"""Mix sources to target weights by budgeting tokens down a tree of domains, languages and sources.

Each node shares its budget among its children by weight. A child with too few
tokens gives what it can't use to its siblings; only what a whole family can't
use goes back up to the ancestors. A leaf then fills its budget from seeded
epochs: whole passes over its documents, and a prefix of one more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
#: Target weights of the training mixture beside 1 for all other values: articles carry most, and English twice any other language.
TARGETS = {"article": 3.0, "book": 2.0, "en": 2.0}
#: Parts that the documents of a leaf are dealt to by their place in the epoch, so that no task sorts a whole leaf.
SLICES = 4096


def text_domain(text: Column) -> Column:
    """The kind of text by its length: notes, articles or books."""
    size = F.length(text)
    return F.when(size >= 10_000, "book").when(size >= 1_000, "article").otherwise("note")


def count_tokens(text: Column) -> Column:
    """Approximate model tokens of a text: its UTF-8 bytes in fours, at least one."""
    return (F.floor(F.octet_length(F.coalesce(text, F.lit(""))) / 4) + 1).cast("bigint")


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each family's ``given`` tokens by weight, none above its ``room``; what one can't use goes to its siblings.

    In order of room per weight, the nodes that fill up come first. The level
    ``rise`` to which the others are filled follows from sums over that order.
    """
    family = Window.partitionBy(*parent)
    fill = F.col("room") / F.col("weight")
    order = family.orderBy(fill, *[F.col(c) for c in LEVELS if c in nodes.columns])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rise = (F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    level = F.max(F.when(F.col("rise") <= F.col("room") / F.col("weight"), F.col("rise"))).over(family)
    return (
        nodes.withColumn("rise", rise)
        .withColumn("level", level)
        .withColumn("budget", F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))))
        .drop("rise", "level", "given")
    )


def budgets(leaves: DataFrame, total: float, epochs: int, weights: dict[str, float] | None = None) -> DataFrame:
    """Token budget of each leaf (domain, lang, source, tokens).

    ``weights`` holds the weight of a value at any level ("en", "src3"); others
    weigh 1. A leaf can give its tokens ``epochs`` times at most. If the whole
    tree has fewer than ``total``, each leaf gives all.
    """
    known = weights or {}
    weigh = lambda c: reduce(lambda rest, kv: F.when(F.col(c) == kv[0], float(kv[1])).otherwise(rest), known.items(), F.lit(1.0))
    room = leaves.withColumn("room", F.col("tokens") * float(epochs))
    given = None
    for depth in range(1, len(LEVELS) + 1):
        at, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = room.groupBy(*at).agg(F.sum("room").alias("room")).withColumn("weight", weigh(at[-1]))
        nodes = nodes.withColumn("given", F.lit(float(total))) if given is None else nodes.join(given, parent)
        given = _share(nodes, parent).select(*at, F.col("budget").alias("given"))
    return given.withColumnRenamed("given", "budget")


def plan_mixture(docs: DataFrame, total: float, epochs: int, weights: dict[str, float] | None = None, seed: int = 5) -> DataFrame:
    """How often each document is taken: doc_id, tokens, the leaf columns and ``copies`` (0 or more).

    Leaves come from the text's domain, ``lang`` and ``source``; nulls count as
    "". The last, partial epoch of a leaf takes its documents in seeded order
    as long as they fit the budget. Rows with the same id and leaf are taken
    alike. No text is moved: only ids, sizes and places in the epoch.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    leaf = [text_domain(F.coalesce("text", F.lit(""))), F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))]
    rows = docs.select(
        "doc_id", count_tokens(F.col("text")).alias("tokens"), place.alias("place"), *[c.alias(n) for c, n in zip(leaf, LEVELS, strict=True)]
    ).checkpoint()
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    target = (
        budgets(leaves, total, epochs, weights)
        .join(leaves, list(LEVELS))
        .select(*LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("full"), "budget", F.col("tokens").alias("leaf_tokens"))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("full") * F.col("leaf_tokens"), F.lit(0.0)))
    )
    part = F.floor(F.col("place") / (2**63 // SLICES))
    parts = rows.groupBy(*LEVELS, part.alias("part")).agg(F.sum("tokens").alias("part_tokens"))
    upto = Window.partitionBy(*LEVELS).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (  # the one part of each leaf in which its prefix ends
        parts.withColumn("before", F.coalesce(F.sum("part_tokens").over(upto), F.lit(0)))
        .join(target, list(LEVELS))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("part_tokens") > F.col("rest")))
        .select(*LEVELS, "part", "before", "full", "rest")
    )
    inside = Window.partitionBy(*LEVELS).orderBy("place")
    ends = (
        rows.withColumn("part", part)
        .join(last, [*LEVELS, "part"])
        .withColumn("after", F.col("before") + F.sum("tokens").over(inside))
        .groupBy(*LEVELS)
        .agg(F.max("full").alias("full"), F.min(F.when(F.col("after") > F.col("rest"), F.col("place"))).alias("end"))
    )
    copies = F.col("full") + F.when(F.col("place") < F.col("end"), 1).otherwise(0)
    return rows.join(ends, list(LEVELS)).select("doc_id", "tokens", *LEVELS, copies.cast("int").alias("copies"))


def mix(docs: DataFrame, share: float, epochs: int, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents of a mixture with ``share`` of the corpus's tokens, each as often as planned."""
    total = docs.agg(F.coalesce(F.sum(count_tokens(F.col("text"))), F.lit(0))).first()[0]
    plan = plan_mixture(docs, share * total, epochs, weights).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("document"))
    return rows.join(plan, "doc_id").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each document in a mixture as large as the corpus, with the weights of TARGETS and up to four epochs."""
    docs = read_table(spark, folder, "documents")
    total = docs.agg(F.coalesce(F.sum(count_tokens(F.col("text"))), F.lit(0))).first()[0]
    return plan_mixture(docs, total, 4, TARGETS)
