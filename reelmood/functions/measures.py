"""Scalar column expressions shared by the analytics jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(release_date: Column | str) -> Column:
    """First four characters of the release date string; null when it is shorter.

    The date is cut, never parsed: ``"2016"`` gives ``"2016"`` and ``""`` gives null.
    """
    d = _col(release_date)
    return F.when(F.length(d) >= 4, F.substring(d, 1, 4))


def release_month(release_date: Column | str) -> Column:
    """Characters 6 and 7 of the release date (``"09"``); null when it has fewer than 7."""
    d = _col(release_date)
    return F.when(F.length(d) >= 7, F.substring(d, 6, 2))


def word_count(content: Column | str) -> Column:
    """Words of a review as splitting on single spaces counts them.

    An empty text is one word, a text of only spaces is none, otherwise one
    plus the spaces left after dropping trailing spaces (so runs of spaces
    count empty words between them). Tabs and newlines are not separators.
    """
    c = _col(content)
    body = F.rtrim(c, F.lit(" "))
    spaces = F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit("")))
    return F.when(c == "", F.lit(1)).when(body == "", F.lit(0)).otherwise(spaces + 1)


def positive_rate(n_positive: Column | str, n_reviews: Column | str) -> Column:
    """Share of positive reviews; null when there are none."""
    return F.try_divide(_col(n_positive).cast("double"), _col(n_reviews).cast("double"))


def sentiment_code(label: Column | str) -> Column:
    """1 for the label ``positive``, 0 for anything else."""
    return F.when(_col(label) == "positive", F.lit(1)).otherwise(F.lit(0))
