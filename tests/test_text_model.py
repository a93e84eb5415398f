"""Corpus reading, TF-IDF features and the linear model against Python statements."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark import RDD
from pyspark.sql import functions as F

from reelmood.operators import model as ML
from reelmood.operators import text as TX
from reelmood.plans import corpus as PC

SIX_TEXTS = [
    "The good good film",
    "the good café",
    "the GOOD film, a café",
    "the bad film",
    "the bad bad café",
    "the bad dull film",
]


def _terms(text):
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


def test_six_text_tfidf(spark):
    docs = spark.createDataFrame(list(enumerate(SIX_TEXTS)), "doc_id bigint, text string")
    counts = TX.term_counts(docs)
    vocab = {r.term: (r.df, round(r.idf, 6)) for r in TX.fit_vocabulary(counts, 6).collect()}
    assert vocab == {"bad": (3, 1.559616), "café": (3, 1.559616), "good": (3, 1.559616), "film": (4, 1.336472)}
    x = {(r.doc_id, r.term): round(r.x, 6) for r in TX.tfidf(counts, TX.fit_vocabulary(counts, 6)).collect()}
    assert x == {
        (0, "film"): 0.451572, (0, "good"): 0.892235,
        (1, "café"): 0.707107, (1, "good"): 0.707107,
        (2, "café"): 0.604749, (2, "film"): 0.518224, (2, "good"): 0.604749,
        (3, "bad"): 0.759339, (3, "film"): 0.650696,
        (4, "bad"): 0.861037, (4, "café"): 0.508542,
        (5, "bad"): 0.759339, (5, "film"): 0.650696,
    }


def _py_docs(spark, tables):
    out = {}
    for r in spark.read.parquet(f"{tables}/review_corpus.parquet").collect():
        m = regex.match(r"^corpus/(train|test)/(pos|neg)/(.+)$", r.file_path)
        if not m or len(r.body) == 0:
            continue
        if any(p.startswith((".", "_")) for p in m.group(3).split("/")):
            continue
        text = bytes(r.body).decode("utf-8", "ignore").replace("�", "")
        out[r.doc_id] = (m.group(1), "positive" if m.group(2) == "pos" else "negative", text)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_corpus_features_match_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    docs = _py_docs(spark, tables)
    got = {r.doc_id: (r.split, r.label, r.text) for r in PC.read_labelled_corpus(spark, tables).collect()}
    assert got == docs

    tf = {(d, t): n for d, (_, _, text) in docs.items() for t, n in Counter(_terms(text)).items()}
    got = {(r.doc_id, r.term): r.tf for r in PC.corpus_term_counts(spark, tables).collect()}
    assert got == tf

    train = {d for d, (s, _, _) in docs.items() if s == "test"}
    n = len(train)
    df = Counter(t for d in train for t in set(_terms(docs[d][2])))
    vocab = {t: (c, math.log((1 + n) / (1 + c)) + 1) for t, c in df.items() if 3 <= c <= 0.95 * n}
    got = {r.term: (r.df, r.idf) for r in PC.fit_vocabulary(spark, tables).collect()}
    assert set(got) == set(vocab)
    assert all(got[t][0] == vocab[t][0] and abs(got[t][1] - vocab[t][1]) < 1e-12 for t in vocab)

    x = {}
    for d, (_, _, text) in docs.items():
        w = {t: (1 + math.log(c)) * vocab[t][1] for t, c in Counter(_terms(text)).items() if t in vocab}
        norm = math.sqrt(sum(v * v for v in w.values()))
        x.update({(d, t): v / norm for t, v in w.items()})
    got = {(r.doc_id, r.term): r.x for r in PC.corpus_tfidf(spark, tables).collect()}
    assert set(got) == set(x) and all(abs(got[k] - x[k]) < 1e-12 for k in x)

    weights = {t: 1.0 for t in PC.POSITIVE_CUES} | {t: -1.0 for t in PC.NEGATIVE_CUES}
    want = {}
    for d, (s, _, _) in docs.items():
        if s == "train":
            m = sum(v * weights.get(t, 0.0) for (dd, t), v in x.items() if dd == d)
            want[d] = (m, "positive" if m > 0 else "negative")
    got = {r.doc_id: (r.margin, r.label) for r in PC.score_corpus_with_fixed_weights(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d][0] - want[d][0]) < 1e-12 and got[d][1] == want[d][1] for d in want)


def test_dense_index_is_dense_and_ordered(spark):
    terms = [f"t{i:04d}" for i in range(500)]
    random.Random(1).shuffle(terms)
    df = spark.createDataFrame([(t,) for t in terms], "term string").repartition(7)
    got = sorted((r["index"], r["term"]) for r in ML.dense_index(df).collect())
    assert got == list(enumerate(sorted(terms)))


def test_dense_index_numbers_every_term_of_a_large_vocabulary_once(spark):
    n = 250_000
    numbers = spark.range(2 * n).select((F.col("id") % n).alias("n"))
    terms = numbers.groupBy("n").agg(F.count("*").alias("f")).select(F.format_string("t%09d", "n").alias("term"), "n", "f")
    got = ML.dense_index(terms.withColumn("order", F.struct(-F.col("f"), "term")), "order")
    assert got.agg(F.count("*"), F.count_if(F.col("index") == F.col("n"))).first() == (n, n)


def _made_up_reviews(n, seed):
    """Made-up review texts: positives lean on one word set, negatives on another."""
    rnd = random.Random(seed)
    pos, neg = ["superb", "moving", "delightful", "warm"], ["dreadful", "boring", "clumsy", "flat"]
    filler = ["film", "plot", "cast", "scene", "the", "and", "story", "actor"]
    rows = []
    for i in range(n):
        label = "positive" if i % 2 else "negative"
        cue = pos if label == "positive" else neg
        words = [rnd.choice(filler) for _ in range(12)] + [rnd.choice(cue) for _ in range(2)]
        rnd.shuffle(words)
        rows.append((i, label, " ".join(words)))
    return rows


@pytest.mark.parametrize("trainer", [ML.train_svm, ML.train_linear_svm], ids=["squared_hinge", "linear_svc"])
def test_training_generalises_and_round_trips(spark, scratch, trainer):
    rows = _made_up_reviews(240, 7)
    train = spark.createDataFrame([r for r in rows if r[0] % 5], "doc_id bigint, label string, text string")
    held = spark.createDataFrame([r for r in rows if r[0] % 5 == 0], "doc_id bigint, label string, text string")
    vocab = TX.fit_vocabulary(TX.term_counts(train), train.count())
    model = trainer(TX.tfidf(TX.term_counts(train), vocab), train.select("doc_id", "label"), vocab, 1000.0)
    model = model.cache()
    scored = ML.score_documents(held, TX.term_counts(held), model).withColumnRenamed("label", "predicted")
    recall = {r.label: r.recall for r in ML.recall_by_label(scored.join(held.select("doc_id", "label"), "doc_id")).collect()}
    assert recall["positive"] >= 0.95 and recall["negative"] >= 0.95

    path = f"{scratch}/model"
    ML.save_model(model, path, {"c": 1000.0})
    again = ML.load_model(spark, path)
    a = {r.doc_id: r.margin for r in ML.score_documents(held, TX.term_counts(held), model).collect()}
    b = {r.doc_id: r.margin for r in ML.score_documents(held, TX.term_counts(held), again).collect()}
    assert a == b
    assert ML.load_params(spark, path)["c"] == 1000.0
    assert model.where(F.col("term").isNull()).count() == 1


def _least_objective(x, y, c):
    """The minimum of the training objective, by damped Newton steps over dense features."""
    loss = lambda w: 0.5 * w @ w + c * np.square(np.maximum(0, 1 - y * (x @ w))).sum()
    w = np.zeros(x.shape[1])
    for _ in range(100):
        wrong = y * (x @ w) < 1
        step = np.linalg.solve(np.eye(len(w)) + 2 * c * x[wrong].T @ x[wrong], 2 * c * x[wrong].T @ y[wrong]) - w
        w = min((w + 0.5**k * step for k in range(20)), key=loss)
    return loss(w), loss


def test_training_reaches_the_least_objective(spark):
    rows = _made_up_reviews(120, 3)
    rows = [(i, "positive" if i % 7 == 0 else label, text) for i, label, text in rows]  # made-up wrong labels
    docs = spark.createDataFrame(rows, "doc_id bigint, label string, text string")
    vocab = TX.fit_vocabulary(TX.term_counts(docs), len(rows))
    features = TX.tfidf(TX.term_counts(docs), vocab)
    model = {r.term: r.weight for r in ML.train_svm(features, docs.select("doc_id", "label"), vocab).collect()}
    terms = [*sorted(t for t in model if t), None]
    x = np.zeros((len(rows), len(terms)))
    x[:, -1] = 1
    for r in features.collect():
        x[r.doc_id, terms.index(r.term)] = r.x
    least, loss = _least_objective(x, np.array([1.0 if label == "positive" else -1.0 for _, label, _ in rows]), 1000.0)
    assert least * (1 - 1e-9) <= loss(np.array([model[t] for t in terms])) <= least * 1.001


def test_text_without_known_terms_gets_the_intercept(spark):
    model = spark.createDataFrame(
        [("good", 3, 1.5, 2.0), (None, None, None, -0.25)], "term string, df bigint, idf double, weight double"
    )
    docs = spark.createDataFrame([(1, "good good"), (2, "nothing known"), (3, "")], "doc_id bigint, text string")
    got = {r.doc_id: (r.margin, r.label) for r in ML.score_documents(docs, TX.term_counts(docs), model).collect()}
    assert got == {1: (1.75, "positive"), 2: (-0.25, "negative"), 3: (-0.25, "negative")}


def test_corpus_files_from_disk(spark, scratch):
    from reelmood.sources import corpus as C

    # Made-up corpus tree, including a hidden file and an unlabelled folder.
    files = {"corpus/train/pos/1_9.txt": b"great film", "corpus/train/neg/2_1.txt": b"dull \xff film",
             "corpus/train/pos/.swp": b"x", "corpus/test/unsup/3_0.txt": b"ok"}
    import os
    for rel, body in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{rel}"), exist_ok=True)
        with open(f"{scratch}/{rel}", "wb") as fh:
            fh.write(body)
    docs = {r.file_path: r.text for r in C.labelled_documents(C.read_corpus_files(spark, scratch)).select("doc_id", "text", F.lit(1)).join(
        C.read_corpus_files(spark, scratch).select("doc_id", "file_path"), "doc_id").collect()}
    assert docs == {"corpus/train/pos/1_9.txt": "great film", "corpus/train/neg/2_1.txt": "dull  film"}


@pytest.mark.parametrize("together", [64, 4])  # the second adds up in groups first
def test_executors_add_up_the_gradients(spark, together, monkeypatch):
    monkeypatch.setattr(ML, "MOST_SUMMED", together)
    seen, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: seen.append(collect(rdd)) or seen[-1])
    block = (np.array([1.0, -1.0]), np.array([0, 1, 1], dtype=np.int32), np.array([0.6, 0.8, 1.0]), np.array([2, 1]))
    blocks = spark.sparkContext.parallelize([(k % 2, block) for k in range(18)], 9)
    got = ML._losses_and_gradients(blocks, {0: np.zeros(3), 1: np.array([0.0, 0.0, 1.0])}, 0.5)
    assert [len(found) for found in seen] == [2]
    assert got[0][0] == pytest.approx(9) and got[0][1] == pytest.approx([-5.4, 1.8, 0])
    assert got[1][0] == pytest.approx(18.5) and got[1][1] == pytest.approx([0, 18, 19])


def test_a_task_sends_one_gradient_for_all_its_blocks(spark, monkeypatch):
    seen, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: seen.append(collect(rdd)) or seen[-1])
    block = (np.array([1.0, -1.0]), np.array([0, 1, 1], dtype=np.int32), np.array([0.6, 0.8, 1.0]), np.array([2, 1]))
    got = ML._losses_and_gradients(spark.sparkContext.parallelize([(0, block)] * 9, 1), {0: np.zeros(3)}, 0.5)
    assert [len(found) for found in seen] == [1]
    assert got[0][0] == pytest.approx(9) and got[0][1] == pytest.approx([-5.4, 1.8, 0])


def test_sums_reach_the_driver_in_single_precision(spark, monkeypatch):
    seen, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: seen.append(collect(rdd)) or seen[-1])
    block = (np.array([1.0, -1.0]), np.array([0, 1, 1], dtype=np.int32), np.array([0.6, 0.8, 1.0]), np.array([2, 1]))
    blocks = spark.sparkContext.parallelize([(0, block)] * 4, 2)
    assert ML.squares(blocks, {0: np.zeros(3)})[0] == pytest.approx([1.44, 6.56, 8])
    ML._losses_and_gradients(blocks, {0: np.zeros(3)}, 0.5)
    assert [vector.dtype for found in seen for _, (_, vector) in found] == [np.float32] * 2


def test_training_stops_as_soon_as_its_points_together_prove_the_gap():
    rng = np.random.default_rng(5)
    x = rng.random((300, 81)) * (rng.random((300, 81)) < 0.2)
    x[:, -1] = 1
    y = rng.choice([-1.0, 1.0], 300)
    least, loss = _least_objective(x, y, 1000.0)
    steps = ML._lbfgs(np.zeros(81), (1 + 2000 * (x**2).sum(0)) ** -0.5, 1e-3)
    w, found = next(steps), None
    while found is None:
        a = np.maximum(0, 1 - y * (x @ w))
        f, g = 1000 * a @ a + 0.5 * w @ w, w - 2000 * x.T @ (a * y)
        try:
            w = steps.send((f, g))
        except StopIteration as end:
            found = end.value
    assert loss(found) <= least * 1.001
    assert 0.5 * g @ g > 1e-3 * f  # the last point alone would not prove it
