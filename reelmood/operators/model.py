"""Linear sentiment model over sublinear TF-IDF features.

The model is a table ``term, df, idf, weight`` with one extra row whose
``term`` is null and whose ``weight`` is the intercept. A text is positive
when ``sum(value * weight) + intercept > 0``; a text without vocabulary
terms gets the intercept alone.

Two trainers are provided:

* ``train_svm`` minimises the squared-hinge soft-margin objective
  ``1/2 |w|^2 + 1/2 b^2 + C * sum(max(0, 1 - y (w.x + b))^2)`` (the intercept
  is a feature with constant value 1, so it is penalised like a weight).
  Spark computes the loss and gradient in every iteration: documents stay
  cached on the executors as sparse blocks, each task reduces its block with
  NumPy, and the executors add up the partial sums, so that the driver gets
  one gradient a step however large the corpus is. Only model-sized vectors
  live on the driver, where L-BFGS updates the weights.
* ``train_linear_svm`` uses ``pyspark.ml.classification.LinearSVC`` (hinge
  loss) with ``regParam = 1 / (C * N)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmood.operators.text import sublinear_weight

#: Steps that the optimizer remembers: as many as fit the bytes, within these bounds.
LEAST_STEPS, MOST_STEPS, STEPS_BYTES = 60, 400, 64 << 20
#: Bytes of features that a task reads in each step, on average.
TASK_BYTES = 16 << 20
#: Partitions whose gradients one task adds up; more are added up in groups first.
MOST_SUMMED = 64


def dense_index(vocabulary: DataFrame, order_col: str = "term") -> DataFrame:
    """Add a dense zero-based ``index`` in ``order_col`` order without a single-task sort.

    Rows are range-partitioned and numbered inside each partition; a small
    table of per-partition counts (one row per partition) gives each
    partition's offset. The ranges come from a sample, so the dealt rows are
    checkpointed: dealt twice, they could be numbered by one set of ranges and
    counted by another.
    """
    parts = vocabulary.repartitionByRange(order_col).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = parts.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)) - 1)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("index", (F.coalesce("_off", F.lit(0)) + F.col("_rn")).cast("int"))
        .drop("_pid", "_rn", "_off")
    )


def _sparse(size):
    from pyspark.ml.linalg import SparseVector, VectorUDT

    def build(indices, values):
        return SparseVector(size, indices or [], values or [])

    return F.udf(build, VectorUDT())


def train_linear_svm(
    features: DataFrame,
    labelled: DataFrame,
    vocabulary: DataFrame,
    c: float = 1000.0,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> DataFrame:
    """Fit the classifier and return the model table.

    ``features``: ``doc_id, term, x``; ``labelled``: ``doc_id, label``
    (``positive``/``negative``) for every training document, with or without
    terms; ``vocabulary``: ``term, df, idf``.
    """
    from pyspark.ml.classification import LinearSVC

    spark = features.sparkSession
    indexed = dense_index(vocabulary).cache()
    size = indexed.count()
    n_docs = labelled.count()
    entries = features.join(indexed.select("term", "index"), "term").select(
        "doc_id", F.struct("index", "x").alias("e")
    )
    per_doc = entries.groupBy("doc_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
    rows = labelled.join(per_doc, "doc_id", "left").select(
        F.when(F.col("label") == "positive", 1.0).otherwise(0.0).alias("y"),
        _sparse(size)(F.col("es.index"), F.col("es.x")).alias("v"),
    )
    svm = LinearSVC(
        featuresCol="v",
        labelCol="y",
        regParam=1.0 / (c * n_docs),
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    fitted = svm.fit(rows)
    coef = fitted.coefficients.toArray().tolist()
    weights = spark.createDataFrame(
        list(enumerate(coef)), T.StructType([T.StructField("index", T.IntegerType()), T.StructField("weight", T.DoubleType())])
    )
    terms = indexed.join(weights, "index").select("term", "df", "idf", "weight")
    intercept = spark.createDataFrame(
        [(None, None, None, float(fitted.intercept))],
        "term string, df bigint, idf double, weight double",
    )
    indexed.unpersist()
    return terms.unionByName(intercept)


def _sparse_rows(features: DataFrame, labelled: DataFrame, indexed: DataFrame) -> DataFrame:
    """``y`` (+1/-1) and the document's sorted feature indices and values, one row per document."""
    entries = features.join(indexed.select("term", "index"), "term").select(
        "doc_id", F.struct("index", "x").alias("e")
    )
    per_doc = entries.groupBy("doc_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
    return labelled.join(per_doc, "doc_id", "left").select(
        F.when(F.col("label") == "positive", 1.0).otherwise(-1.0).alias("y"),
        F.coalesce(F.col("es.index"), F.array().cast("array<int>")).alias("idx"),
        F.coalesce(F.col("es.x"), F.array().cast("array<double>")).alias("val"),
    )


def _pack(batches):
    """Each batch of documents as one row of four packed arrays."""
    import numpy as np
    import pyarrow as pa

    for b in batches:
        arrays = {
            "y": b["y"].to_numpy(),
            "idx": b["idx"].flatten().to_numpy(),
            "val": b["val"].flatten().to_numpy(),
            "sizes": np.diff(b["idx"].offsets.to_numpy()),
        }
        yield pa.RecordBatch.from_pydict({name: [a.tobytes()] for name, a in arrays.items()})


def _blocks(rows: DataFrame):
    """Cache the documents as sparse blocks of NumPy arrays.

    Each Arrow batch is one block, so blocks are bounded however large the
    corpus is. A task gets TASK_BYTES of them: starting more tasks would take
    longer than their work, as there are hundreds of steps.
    The packed rows are checkpointed in the shared folder: every optimizer
    step reads them, so a lost executor re-reads its blocks instead of
    computing all features again. This is the one place the library uses the
    RDD API: each step reduces the blocks with NumPy and combines the partial
    sums on the executors, the same scheme Spark's own ML optimizers use.
    """
    import numpy as np

    packed = rows.hint("rebalance").mapInArrow(_pack, "y binary, idx binary, val binary, sizes binary").checkpoint()
    size = packed.agg(F.coalesce(F.sum(F.length("idx") + F.length("val")), F.lit(0))).first()[0]
    kinds = (np.float64, np.int32, np.float64, np.int32)
    return packed.rdd.coalesce(size // TASK_BYTES + 1).map(lambda r: tuple(np.frombuffer(a, k) for a, k in zip(r, kinds, strict=True))).cache()


def _sums(blocks, values: dict, part) -> dict:
    """For each problem in ``values``, the sum of ``part(value, *block)``, a number and a vector, over its blocks.

    ``blocks`` are pairs (problem, block). Each task adds up its blocks, so that no
    block's vector leaves it alone. Sums reach the driver in single precision: their
    rounding is far below what the optimizer has to tell apart.
    """
    import numpy as np

    shared = blocks.context.broadcast(values)

    def added(p, q):
        return p[0] + q[0], p[1] + q[1]

    def summed(tagged):
        sums = {}
        for problem, block in tagged:
            if problem in shared.value:
                one = part(shared.value[problem], *block)
                sums[problem] = added(sums[problem], one) if problem in sums else one
        return sums.items()

    parts, n = blocks.mapPartitions(summed), blocks.getNumPartitions()
    if n > MOST_SUMMED:
        groups = math.isqrt(n)
        grouped = parts.mapPartitionsWithIndex(lambda i, sums: (((i % groups, k), one) for k, one in sums))
        parts = grouped.reduceByKey(added, groups).map(lambda item: (item[0][1], item[1]))
    if n > len(values):
        parts = parts.reduceByKey(added, len(values))
    sums = {k: (0.0, np.zeros(len(v))) for k, v in values.items()}
    for k, (number, vector) in parts.mapValues(lambda one: (one[0], one[1].astype(np.float32))).collect():
        sums[k] = added(sums[k], (number, vector))
    shared.unpersist()
    return sums


def _losses_and_gradients(blocks, weights: dict, c: float) -> dict:
    """Squared-hinge loss and gradient at each problem's weight vector (last entry: intercept), in one pass."""
    import numpy as np

    def partial(w, y, idx, val, lens):
        n_features = len(w) - 1
        doc = np.repeat(np.arange(len(y)), lens)
        margin = np.bincount(doc, weights=w[idx] * val, minlength=len(y)) + w[n_features]
        a = np.maximum(0.0, 1.0 - y * margin)
        coef = -2.0 * c * a * y
        grad = np.bincount(idx, weights=np.repeat(coef, lens) * val, minlength=n_features + 1)
        grad[n_features] += coef.sum()
        return c * float(a @ a), grad

    return {k: (loss + 0.5 * float(weights[k] @ weights[k]), grad + weights[k]) for k, (loss, grad) in _sums(blocks, weights, partial).items()}


def squares(blocks, starts: dict) -> dict:
    """For each problem, the sum of every feature's squared values: how strongly the loss can curve along it."""
    import numpy as np

    def partial(w, y, idx, val, lens):
        sums = np.bincount(idx, weights=val * val, minlength=len(w))
        sums[-1] += len(y)
        return 0.0, sums

    return {k: sums for k, (_, sums) in _sums(blocks, starts, partial).items()}


def _lbfgs(x, scale, gap: float):
    """Limited-memory BFGS with a backtracking (Armijo) line search, as a generator.

    It yields points and is sent the loss and gradient there, so that several
    problems can share each pass over the data; it returns the minimum. ``scale``
    is the length of a first step along each feature relative to the others. The
    more steps it remembers, the fewer passes it takes; a large vocabulary leaves
    room for fewer.

    It stops when ``f`` is proven to exceed its minimum by ``gap`` of its value at
    most. Each point seen gives a solution of the dual problem, with ``x - g`` as
    its weights, whose value ``f - g.g/2`` is never above the minimum. The dual
    value is concave, so a mixture of these solutions bounds the minimum too, and
    more closely than any one, as their errors cancel out.
    """
    import numpy as np

    memory = max(LEAST_STEPS, min(MOST_STEPS, STEPS_BYTES // (2 * x.nbytes)))
    f, g = yield x
    hist = []
    mixed, gain = x - g, f - 0.5 * (g @ g) + 0.5 * ((x - g) @ (x - g))
    while f - (gain - 0.5 * (mixed @ mixed)) > gap * f:
        q = g.copy()
        alphas = []
        for rho, s, y in reversed(hist):
            a = rho * (s @ q)
            q -= a * y
            alphas.append((rho, a, s, y))
        gamma = 1.0 / (hist[-1][0] * (hist[-1][2] @ (scale * hist[-1][2]))) if hist else 1.0 / max(1.0, math.sqrt(g @ (scale * g)))
        r = gamma * scale * q
        for rho, a, s, y in reversed(alphas):
            r += s * (a - rho * (y @ r))
        t, slope = 1.0, -(g @ r)
        xn = x - r
        fn, gn = yield xn
        while not fn <= f + 1e-4 * t * slope:
            t *= 0.5
            if t < 1e-12:
                raise ArithmeticError(f"training found no descent at objective {f}")
            xn = x - t * r
            fn, gn = yield xn
        s, y = xn - x, gn - g
        if y @ s > 1e-12:
            hist = [*hist, (1.0 / (y @ s), s, y)][-memory:]
        x, f, g = xn, fn, gn
        step = x - g - mixed
        more = f - 0.5 * (g @ g) + 0.5 * ((x - g) @ (x - g)) - gain
        share = min(1.0, max(0.0, (more - mixed @ step) / max(step @ step, 1e-300)))
        mixed, gain = mixed + share * step, gain + share * more
    return x


def minimise(blocks, starts: dict, curving: dict, c: float, gap: float) -> dict:
    """The weights of every problem in ``starts``, all trained at once: each pass serves every problem that is not done.

    ``curving`` are the problems' ``squares``. Steps along common terms are shortened by the
    root of their curvature, which saves about half of the passes that steps of one length take.
    """
    running = {k: _lbfgs(w, (1.0 + 2.0 * c * curving[k]) ** -0.5, gap) for k, w in starts.items()}
    asked, done = {k: next(steps) for k, steps in running.items()}, {}
    while asked:
        answers, asked = _losses_and_gradients(blocks, asked, c), {}
        for k, answer in answers.items():
            try:
                asked[k] = running[k].send(answer)
            except StopIteration as end:
                done[k] = end.value
    return done


def train_svm(
    features: DataFrame, labelled: DataFrame, vocabulary: DataFrame, c: float = 1000.0, gap: float = 1e-3
) -> DataFrame:
    """Fit the squared-hinge linear SVM and return the model table.

    ``features``: ``doc_id, term, x``; ``labelled``: ``doc_id, label`` for every
    training document, with or without terms; ``vocabulary``: ``term, df, idf``.
    The objective exceeds its minimum by the share ``gap`` at most.
    """
    import numpy as np
    import pyarrow as pa

    spark = features.sparkSession
    indexed = dense_index(vocabulary).cache()
    size = indexed.count()
    blocks = _blocks(_sparse_rows(features, labelled, indexed))
    tagged, start = blocks.map(lambda block: (0, block)), {0: np.zeros(size + 1)}
    w = minimise(tagged, start, squares(tagged, start), c, gap)[0]
    blocks.unpersist()
    weights = spark.createDataFrame(pa.table({"index": np.arange(size, dtype=np.int32), "weight": w[:size]}))
    terms = indexed.join(weights, "index").select("term", "df", "idf", "weight")
    intercept = spark.createDataFrame([(None, None, None, float(w[size]))], "term string, df bigint, idf double, weight double")
    out = terms.unionByName(intercept).cache()
    out.count()
    indexed.unpersist()
    return out


def intercept_of(model: DataFrame) -> float:
    row = model.where(F.col("term").isNull()).select("weight").first()
    return float(row[0]) if row and row[0] is not None else 0.0


def term_weights(model: DataFrame) -> DataFrame:
    return model.where(F.col("term").isNotNull()).select("term", "idf", "weight")


def margins(counts: DataFrame, model: DataFrame, keys: list, intercept: float) -> DataFrame:
    """``*keys, margin`` for every key with at least one vocabulary term.

    One grouped aggregate computes both the dot product and the norm, so the
    normalised TF-IDF vector is never materialised.
    """
    w = sublinear_weight("tf", "idf")
    joined = counts.join(term_weights(model), "term").select(*keys, w.alias("v"), "weight")
    agg = joined.groupBy(*keys).agg(
        F.sum(F.col("v") * F.col("weight")).alias("dot"), F.sum(F.col("v") * F.col("v")).alias("ss")
    )
    return agg.select(*keys, (F.lit(intercept) + F.col("dot") / F.sqrt("ss")).alias("margin"))


def label_of(margin) -> F.Column:
    return F.when(margin > 0, F.lit("positive")).otherwise(F.lit("negative"))


def score_documents(docs: DataFrame, counts: DataFrame, model: DataFrame, keys: list | None = None) -> DataFrame:
    """``*keys, margin, label`` for every document in ``docs``; no known term gives the intercept."""
    keys = keys or ["doc_id"]
    b = intercept_of(model)
    m = margins(counts, model, keys, b)
    out = docs.select(*keys).join(m, keys, "left")
    margin = F.coalesce(F.col("margin"), F.lit(b))
    return out.select(*keys, margin.alias("margin"), label_of(margin).alias("label"))


def recall_by_label(scored: DataFrame) -> DataFrame:
    """Per true label: ``n_correct``, ``n_total`` and ``recall``; needs ``label`` and ``predicted``."""
    return (
        scored.groupBy("label")
        .agg(F.count_if(F.col("label") == F.col("predicted")).alias("n_correct"), F.count(F.lit(1)).alias("n_total"))
        .select("label", "n_correct", "n_total", (F.col("n_correct") / F.col("n_total")).alias("recall"))
    )


def save_model(model: DataFrame, path: str, params: dict) -> None:
    """Write the model table and a one-row parameter table below ``path``.

    Both are written once with commit markers (see ``streaming.sinks``): a
    save that died half-way is never read, and nothing is overwritten.
    """
    from reelmood.streaming import sinks

    spark = model.sparkSession
    sinks.write_batch(model, f"{path}/weights", 0, skip_empty=False)
    sinks.write_batch(spark.createDataFrame([params]), f"{path}/params", 0, skip_empty=False)


def is_saved(spark: SparkSession, path: str) -> bool:
    """True when a complete model (weights and parameters) is saved at ``path``."""
    from reelmood.streaming import sinks

    return sinks.is_committed(spark, f"{path}/weights", 0) and sinks.is_committed(spark, f"{path}/params", 0)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    from reelmood.streaming import sinks

    return sinks.read_appended(spark, f"{path}/weights").drop(sinks.BATCH_COL)


def load_params(spark: SparkSession, path: str) -> dict:
    from reelmood.streaming import sinks

    return sinks.read_appended(spark, f"{path}/params").drop(sinks.BATCH_COL).first().asDict()
