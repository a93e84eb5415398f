"""The choice of the penalty against models that plain NumPy minimises."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmood.operators import model as ML
from reelmood.plans import corpus


def _features(docs, known, n):
    """L2-normalised TF-IDF rows with a last column of ones, over the terms that ``known`` documents have often enough."""
    df = Counter(t for d in known for t in docs[d])
    terms = {t: i for i, t in enumerate(sorted(t for t, k in df.items() if corpus.MIN_DF <= k <= corpus.MAX_DF * n))}
    rows = np.zeros((len(docs), len(terms) + 1))
    for r, counts in enumerate(docs.values()):
        for t, tf in counts.items():
            if t in terms:
                rows[r, terms[t]] = (1 + math.log(tf)) * (math.log((1 + n) / (1 + df[t])) + 1)
        rows[r] /= np.linalg.norm(rows[r]) or 1
    rows[:, -1] = 1
    return rows


def _exact(x, y, c):
    """Newton's method on the squared-hinge objective."""
    w = np.zeros(x.shape[1])
    value = lambda w: 0.5 * w @ w + c * (np.maximum(0, 1 - y * (x @ w)) ** 2).sum()
    for _ in range(200):
        a = np.maximum(0, 1 - y * (x @ w))
        g = w - 2 * c * x.T @ (a * y)
        if g @ g < 1e-12 * max(1, value(w)):
            break
        active = x[a > 0]
        step = np.linalg.solve(np.eye(len(w)) + 2 * c * active.T @ active, g)
        t = 1.0
        while value(w - t * step) > value(w) - 1e-4 * t * (g @ step) and t > 1e-10:
            t /= 2
        w = w - t * step
    return w


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_penalties_are_judged_as_by_exact_models(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    labels = {r.doc_id: 1 if r.label == "positive" else -1 for r in corpus.labelled(spark, tables).where("split = 'test'").collect()}
    docs = defaultdict(dict, {d: {} for d in sorted(labels)})
    for r in corpus.corpus_term_counts(spark, tables).collect():
        if r.doc_id in labels:
            docs[r.doc_id][r.term] = r.tf
    ids = np.array(list(docs))
    y = np.array([labels[d] for d in ids])
    want = Counter()
    for k in range(corpus.FOLDS):
        inside = ids % corpus.FOLDS != k
        x = _features(docs, ids[inside], int(inside.sum()))
        for c in corpus.CANDIDATE_C:
            w = _exact(x[inside], y[inside], c)
            want[c] += int(((x[~inside] @ w > 0) == (y[~inside] > 0)).sum())
    got = corpus.tune_sentiment_model(spark, tables).collect()
    slack = math.ceil(0.02 * len(ids))
    assert len(got) == len(want) and all(abs(r.n_correct - want[r.c]) <= slack and r.n_total == len(ids) for r in got)
    chosen = [r.c for r in got if r.chosen]
    assert chosen == [min((r for r in got), key=lambda r: (-r.n_correct, r.c)).c]
    saved = f"{corpus.model_path(spark, tables)}/tuned"
    assert ML.load_params(spark, saved)["c"] == chosen[0] and ML.load_model(spark, saved).where("term IS NULL").count() == 1
