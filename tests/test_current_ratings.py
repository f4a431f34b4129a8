"""Current ratings from a stream: late, repeated and revised rows, and going on after a stop."""

from __future__ import annotations

import datetime as dt

from orchard.plans.ratings import RATING_COLUMNS, current_ratings, current_ratings_stream, update_current_ratings
from tests.compare import assert_same, duck

CURRENT = """
SELECT user_id, item_id, max(rating) AS rating, rated_at
FROM (SELECT *, max(rated_at) OVER (PARTITION BY user_id, item_id) AS latest FROM ratings WHERE rating > 0 AND NOT isnan(rating))
WHERE rated_at = latest GROUP BY ALL
"""


def test_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(current_ratings_stream(spark, folder), duck(folder), CURRENT)


def test_batches_in_any_order(spark, tmp_path):
    def day(n):
        return dt.datetime(2018, 1, n)

    # Ratings made up for this test.
    batches = [
        [(1, 1, 4.0, day(5)), (1, 2, 3.0, day(1)), (2, 1, None, day(1))],
        [(1, 1, 2.0, day(3)), (1, 1, -1.0, day(9)), (1, 2, 5.0, day(1)), (3, 1, float("nan"), day(2))],
        [(1, 1, 4.0, day(5)), (2, 1, 1.0, day(7)), (2, 1, 0.0, day(8))],
    ]
    want = {(1, 1, 4.0, day(5)), (1, 2, 5.0, day(1)), (2, 1, 1.0, day(7))}
    for name, order in (("forward", batches), ("backward", batches[::-1])):
        source, store = str(tmp_path / name / "in"), str(tmp_path / name / "store")
        for rows in order:
            spark.createDataFrame(rows, RATING_COLUMNS).coalesce(1).write.mode("append").parquet(source)
            update_current_ratings(spark, source, store)
            assert current_ratings(spark, store).count() > 0
        update_current_ratings(spark, source, store)  # nothing new
        assert {tuple(r) for r in current_ratings(spark, store).collect()} == want
