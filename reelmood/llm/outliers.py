"""Reject documents whose text statistics lie far from those of their language and source.

Plain rules catch what is too short or repeats itself. The rest is judged by a
robust multivariate test: per group, the minimum-covariance-determinant method
finds the mean and covariance of the tightest part of the documents, and those
with a large Mahalanobis distance from it are rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.sources.tables import read_table

WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
FEATURES = ("symbols", "capitals", "word_length")
#: Words that a text's ratios are mixed with, at the group's median, so that short texts are not judged by chance.
PRIOR_WORDS = 50
#: Share of a group that the tightest part holds, and steps that find it.
CORE, STEPS = 0.75, 4
#: Standard deviation that each transformed statistic has at least.
LEAST_DEVIATION = 0.05
#: Squared distance from which a document is an outlier, where 2.37 is the median for clean normal data.
CUTOFF, MEDIAN_DISTANCE = 150.0, 2.37
#: Documents of smaller groups are judged by their whole language, and those of smaller languages by all documents.
LEAST_ROWS = 50


def _same_neighbour(by_hash: str) -> Column:
    """Positions of windows that stand beside an equal one when sorted by hash, in text order."""
    same = lambda x, i: F.coalesce(x["h"] == F.get(by_hash, i)["h"], F.lit(False))
    return F.array_sort(F.transform(F.filter(by_hash, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))


def _covered(starts: str) -> Column:
    """Words that windows beginning at these positions cover together."""
    fresh = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
    return F.aggregate(fresh, F.lit(0).cast("bigint"), lambda a, b: a + b)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of each whole text; a null text has no words.

    The optimizer keeps each step as it is, since the next one reads its arrays many times.
    """
    word = lambda i: F.get("words", i)
    text = F.coalesce("text", F.lit(""))
    size_without = lambda chars: F.length(F.regexp_replace("text", chars, "")).cast("bigint")
    steps = (
        docs.select("doc_id", "lang", "source", text.alias("text"))
        .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\f\r", "")) > 0))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn(
            "windows",
            F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))),
                lambda w, i: F.xxhash64(w, *[word(i + k) for k in range(1, WINDOW)]),
            ),
        )
        .withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
        .withColumn("by_hash", F.when(F.col("repeats"), F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("again", F.when(F.col("repeats"), _same_neighbour("by_hash")))
    )
    return steps.select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        size_without(SPACE).alias("word_chars"),
        (F.length("text") - size_without(r"[#*$%&|<>]+")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(_covered("again"), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        (F.length("text") - size_without(r"[A-Z!]+")).alias("n_capitals"),
    ).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _pair(i: int, j: int) -> str:
    return f"c{min(i, j)}{max(i, j)}"


def _moments(weighted: DataFrame, keys: list[str], dims: int) -> DataFrame:
    """Mean and factored covariance (C = L D L') of each group: m, l and d columns, and log_det."""
    x = [F.col(f"x{i}") for i in range(dims)]
    sums = [F.avg(x[i]).alias(f"m{i}") for i in range(dims)]
    sums += [F.covar_pop(x[i], x[j]).alias(_pair(i, j)) for i in range(dims) for j in range(i, dims)]
    out = weighted.groupBy(*keys).agg(*sums)
    for j in range(dims):
        known = [F.col(f"l{j}{k}") ** 2 * F.col(f"d{k}") for k in range(j)]
        out = out.withColumn(f"d{j}", F.greatest(reduce(lambda a, b: a - b, known, F.col(_pair(j, j))), F.lit(0.0)) + LEAST_DEVIATION**2)
        for i in range(j + 1, dims):
            known = [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") * F.col(f"d{k}") for k in range(j)]
            out = out.withColumn(f"l{i}{j}", reduce(lambda a, b: a - b, known, F.col(_pair(i, j))) / F.col(f"d{j}"))
    drop = [_pair(i, j) for i in range(dims) for j in range(i, dims)]
    return out.withColumn("log_det", reduce(add, [F.log(f"d{i}") for i in range(dims)])).drop(*drop)


def _distance(dims: int) -> Column:
    """Squared Mahalanobis distance of x0.. from the group's moments, by forward substitution."""
    y: list[Column] = []
    for i in range(dims):
        y.append(reduce(lambda a, b: a - b, [F.col(f"l{i}{k}") * y[k] for k in range(i)], F.col(f"x{i}") - F.col(f"m{i}")))
    return reduce(add, [y[i] ** 2 / F.col(f"d{i}") for i in range(dims)])


def robust_distances(vectors: DataFrame, group: str, dims: int, starts: int = 3, seed: int = 7) -> DataFrame:
    """Per group: moments of its tightest part, and ``typical``, the median distance from them.

    ``vectors`` has the group column, an id and x0, x1, ... The first start takes
    all rows, each other one a seeded half of them. From each, a few steps keep
    the nearest share of the rows and take the moments again; the start whose
    covariance has the smallest determinant wins. Only one row per group and
    start is kept between steps, so the data move as partial sums.
    """
    key = [group, "start"]
    rows = vectors.withColumn("start", F.explode(F.array(*[F.lit(s) for s in range(starts)])))
    half = F.pmod(F.xxhash64("id", "start", F.lit(seed)), F.lit(2)) == 0
    fit = _moments(rows.where((F.col("start") == 0) | half), key, dims)
    for _ in range(STEPS):
        near = rows.join(fit, key).withColumn("distance", _distance(dims))
        edge = near.groupBy(*key).agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        fit = _moments(near.join(edge, key).where("distance <= edge").select(*rows.columns), key, dims).checkpoint()
    best = fit.groupBy(group).agg(F.min_by("start", F.struct("log_det", "start")).alias("start"))
    fit = fit.join(best, key)
    typical = rows.join(fit, key).groupBy(group).agg(F.percentile_approx(_distance(dims), 0.5, 1000).alias("typical"))
    return fit.drop("start").join(typical, group)


def _with_peers(named: DataFrame) -> DataFrame:
    """Each document once for every set of peers that it belongs to and that some document is judged by; ``own`` marks the set that judges it."""
    sources = named.groupBy("g_lang", "g_source").agg(F.count("*").alias("n"))
    small = F.col("n") < LEAST_ROWS
    langs = sources.groupBy("g_lang").agg(F.sum("n").alias("n_lang"), F.max(small).alias("by_lang"))
    rare = F.col("n_lang") < LEAST_ROWS
    corpus = langs.agg(F.max(rare).alias("by_all"))
    sizes = sources.join(langs, "g_lang").crossJoin(F.broadcast(corpus))
    source, lang, every = F.to_json(F.struct("g_lang", "g_source")), F.to_json(F.struct("g_lang")), F.lit("{}")
    sets = F.array_compact(F.array(F.when(~small, source), F.when(F.col("by_lang") & ~rare, lang), F.when(F.col("by_all"), every)))
    judge = F.when(~small, source).when(~rare, lang).otherwise(every)
    placed = named.join(sizes.select("g_lang", "g_source", judge.alias("judge"), sets.alias("sets")), ["g_lang", "g_source"])
    return placed.withColumn("peers", F.explode("sets")).withColumn("own", F.col("peers") == F.col("judge")).drop("sets", "judge")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics of each document, base_failed, distance and kept.

    Null languages and sources are groups of their own. Rows with no text fail
    the plain rules. The documents of a group with fewer than LEAST_ROWS are
    measured by all of their language, and if that has fewer too, by the corpus.
    """
    stats = text_statistics(docs).checkpoint()
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    judged = stats.where(~F.col("base_failed"))
    ratio = {
        "symbols": F.col("n_symbols") / F.col("n_words"),
        "capitals": F.col("n_capitals") / F.col("word_chars"),
        "word_length": F.col("word_chars") / F.col("n_words"),
    }
    named = judged.select("doc_id", "n_words", lang.alias("g_lang"), source.alias("g_source"), *[ratio[k].alias(k) for k in FEATURES])
    grouped = _with_peers(named)
    usual = grouped.groupBy("peers").agg(*[F.percentile_approx(k, 0.5, 1000).alias(f"usual_{k}") for k in FEATURES])
    share = F.col("n_words") / (F.col("n_words") + PRIOR_WORDS)
    mixed = {k: F.col(f"usual_{k}") + share * (F.col(k) - F.col(f"usual_{k}")) for k in FEATURES}
    scaled = (F.log1p(10 * mixed["symbols"]), F.log(mixed["capitals"] + 0.01), F.log(mixed["word_length"]))
    vectors = (
        grouped.join(usual, "peers")
        .select("peers", "own", F.col("doc_id").alias("id"), *[x.alias(f"x{i}") for i, x in enumerate(scaled)])
        .checkpoint()
    )
    fit = robust_distances(vectors, "peers", len(FEATURES))
    scale = MEDIAN_DISTANCE / F.greatest("typical", F.lit(1e-9))
    far = vectors.where("own").join(fit, "peers").select(F.col("id").alias("doc_id"), (_distance(len(FEATURES)) * F.least(scale, F.lit(1.0))).alias("distance"))
    far = far.where(F.col("distance") > CUTOFF).groupBy("doc_id").agg(F.max("distance").alias("distance"))
    return stats.join(far, "doc_id", "left").withColumn("kept", ~F.col("base_failed") & F.col("distance").isNull())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and statistics of every document."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
