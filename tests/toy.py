"""Small hand-made tables whose expected results are worked out by hand in the tests."""

from __future__ import annotations

import datetime as dt

from edgeloom.sources import schemas

T0 = dt.datetime(2020, 1, 1)


def ts(day: int) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


# (userId, movieId, rating, timestamp); odd rows are marked.
RATINGS = [
    (1, 10, 5.0, ts(1)),
    (1, 20, 3.5, ts(2)),
    (1, 20, 3.5, ts(2)),  # exact repeat of the row above
    (2, 10, 0.5, ts(3)),
    (2, 30, 4.0, ts(4)),
    (3, 20, 2.0, ts(5)),
    (3, 40, 1.0, ts(6)),  # item without scores, largest item id
    (4, 10, None, ts(7)),  # NULL rating
    (None, 10, 3.0, ts(8)),  # NULL user
    (4, None, 3.0, ts(9)),  # NULL item
    (4, 30, float("nan"), ts(10)),  # NaN rating
    (4, 30, 3.25, ts(11)),  # off the half-step scale
    (4, 20, 4.5, None),  # NULL timestamp, valid
]

# (movieId, tagId, relevance)
SCORES = [
    (10, 1, 0.9),
    (10, 2, 0.1),
    (30, 1, 0.4),
    (99, 1, 0.7),  # item never rated
    (99, 2, 0.8),
    (30, 2, None),  # NULL relevance: no usable score
]


def ratings(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else RATINGS, schemas.RATINGS)


def scores(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else SCORES, schemas.GENOME_SCORES)
