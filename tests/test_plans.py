"""Physical plans: documents parsed once, no Python in the metrics, narrow scans."""

import pytest

from reelmood.operators import movies as M
from reelmood.plans import analytics as P
from reelmood.plans import topics as T

METRICS = [
    P.movies_by_language,
    P.reviews_by_sentiment,
    P.reviews_by_month,
    P.positive_rate_by_month,
    P.positive_rate_by_year,
    P.movies_by_genre_id,
    P.positive_rate_by_genre_list,
    P.positive_rate_by_genre,
    P.movies_by_genre_name,
    P.sentiment_by_language,
    P.positive_rate_by_language_year,
    P.review_length_by_sentiment,
    P.top_reviewed_movies,
    P.approx_distinct_authors_by_language,
    P.approx_review_length_quantiles,
    P.analyzed_movie_word_counts,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan):
    return "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_documents_are_parsed_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    jobs = [(M.movie_table(P.scored_topic(spark, tables)), ["msg_key", "msg_ts"]), (M.raw_records(T.raw_topic(spark, tables)), ["msg_key"])]
    for df, unread in jobs:
        plan = _plan(df)
        assert plan.count("parseJson") == 1 and _no_python(plan) and "SortAggregate" not in plan
        scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert scan and all(c not in s for s in scan for c in unread)


@pytest.mark.parametrize("job", METRICS, ids=lambda j: j.__name__)
def test_metrics_read_the_narrow_movie_table(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert "parseJson" not in plan and _no_python(plan) and "SortAggregate" not in plan


def test_year_metric_prunes_columns(spark, data_root):
    plan = _plan(P.positive_rate_by_year(spark, f"{data_root}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "reviews" in line]
    assert scans and all("title" not in s and "original_language" not in s and "author" not in s for s in scans)
