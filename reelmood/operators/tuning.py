"""Choose the classifier's penalty by cross-validation.

Each fold has features of its own: the vocabulary and its document frequencies come
from the other folds alone, so nothing about the held-out documents leaks into the
model that labels them. The models of all folds are trained together, one penalty
after another, each from the weights of the one before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators import model as ML
from reelmood.operators import text as TX


def cross_validate(
    counts: DataFrame, labelled: DataFrame, penalties: list, folds: int, min_df: int, max_df: float, gap: float
) -> dict:
    """For each penalty, how many documents a model trained without their fold labels right.

    ``counts``: ``doc_id, term, tf``; ``labelled``: ``doc_id, label`` for every
    document. A document's fold is its id modulo ``folds``. The models are those of
    ``model.train_svm``, trained to within ``gap`` times the penalty: margins under a
    small penalty are near zero, so its models must be closer to the minimum.
    """
    import numpy as np

    fold = F.pmod("doc_id", F.lit(folds))
    context = counts.sparkSession.sparkContext

    @inheritable_thread_target(counts.sparkSession)
    def prepared(k: int) -> tuple:
        inside = counts.where(fold != k)
        vocabulary = TX.fit_vocabulary(inside, labelled.where(fold != k).count(), min_df, max_df)
        indexed = ML.dense_index(vocabulary).checkpoint()
        features = TX.tfidf(counts, indexed)
        parts = (ML._blocks(ML._sparse_rows(features.where(part), labelled.where(part), indexed)) for part in (fold != k, fold == k))
        return indexed.count(), *(blocks.map(lambda block: (k, block)) for blocks in parts)

    with ThreadPoolExecutor(folds) as pool:  # the jobs of one fold alone leave most cores idle
        sizes, training, held_out = zip(*pool.map(prepared, range(folds)), strict=True)
    training, held_out = context.union(list(training)), context.union(list(held_out))

    def right(weights: dict) -> int:
        def correct(tagged):
            problem, (y, idx, val, lens) = tagged
            w = weights[problem]
            margin = np.bincount(np.repeat(np.arange(len(y)), lens), weights=w[idx] * val, minlength=len(y)) + w[-1]
            return int(((margin > 0) == (y > 0)).sum())

        return held_out.map(correct).sum()

    found, weights = {}, {k: np.zeros(n + 1) for k, n in enumerate(sizes)}
    curving = ML.squares(training, weights)
    for c in sorted(penalties):
        weights = ML.minimise(training, weights, curving, c, gap * c)
        found[c] = right(weights)
    return found
