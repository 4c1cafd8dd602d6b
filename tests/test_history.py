"""Jobs about the past, against SQL and the laws that they promise."""

import pytest
from pyspark.sql import functions as F

from reelframe.operators.relational import SPAN, with_totals_before
from reelframe.plans import history as H
from tests.oracle import assert_same, rows_of_spark
from tests.tables import write_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(H.rating_features_as_of, H.RATING_FEATURES_AS_OF_SQL),
                                     (H.rating_history_periods, H.RATING_HISTORY_PERIODS_SQL)],
                         ids=["features", "periods"])
def test_matches_sql(spark, data_root, scale, job, sql):
    assert_same(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql)


def test_features_see_only_earlier_seconds(spark, scratch):
    # Made-up ratings around midnight, one second twice, before 1970, without a rating and without a time.
    rows = [(1, 7, 4.0, SPAN - 1), (2, 7, 2.0, SPAN), (2, 7, 2.0, SPAN), (1, 7, 5.0, SPAN + 1), (3, 7, 1.0, -5),
            (3, 7, None, 0), (3, 7, 3.0, None)]
    got = H.rating_features_as_of(spark, write_tables(spark, scratch, ratings=rows)).collect()
    assert sorted((r.ts, r.movie_n_before, r.movie_avg_before, r.user_n_before, r.user_avg_before) for r in got) == [
        (-5, 0, None, 0, None), (SPAN - 1, 1, 1.0, 0, None), (SPAN, 2, 2.5, 0, None), (SPAN, 2, 2.5, 0, None),
        (SPAN + 1, 4, 2.25, 1, 4.0)]


def test_features_of_keys_with_many_ratings(spark, data_root):
    """Ratings are shuffled once for each side; a movie or viewer with many of them is dealt by day."""
    features = H.rating_features_as_of(spark, f"{data_root}/sf0.001")
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    rows = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet").dropna(subset=["rating", "ts"])
    whole, dealt = (rows_of_spark(with_totals_before(rows, ["user_id", "movie_id"], "ts", "rating", heavy))
                    for heavy in (1_000_000, 20))
    assert whole == dealt


def test_later_ratings_change_no_earlier_features(spark, data_root, scratch):
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    until = ratings.approxQuantile("ts", [0.5], 0.01)[0]
    ratings.filter(F.col("ts") < until).write.parquet(f"{scratch}/ratings.parquet")
    whole = H.rating_features_as_of(spark, f"{data_root}/sf0.001").filter(F.col("ts") < until)
    assert rows_of_spark(whole) == rows_of_spark(H.rating_features_as_of(spark, scratch))


def test_periods_of_one_pair(spark, scratch):
    # Made-up events: rated, rated the same, changed, withdrawn twice, rated without a value, then both at once.
    events = [(1, 1, 1, "rate", 3.0, 10), (2, 1, 1, "rate", 3.0, 20), (3, 1, 1, "rate", 4.0, 30),
              (3, 1, 1, "rate", 4.0, 30), (4, 1, 1, "withdraw", None, 40), (5, 1, 1, "withdraw", 2.0, 50),
              (6, 1, 1, "rate", None, 60), (7, 1, 1, "rate", 5.0, 70), (7, 1, 1, "withdraw", None, 70),
              (8, 1, 1, "rate", 1.0, 80), (9, 1, 1, "rate", 2.0, 80), (1, 2, 1, "withdraw", None, 10)]
    got = H.rating_history_periods(spark, write_tables(spark, scratch, rating_events=events)).collect()
    assert {tuple(r)[2:] for r in got} == {(3.0, 10, 30), (4.0, 30, 40), (None, 60, 70), (2.0, 80, None)}
    assert [r.user_id for r in got] == [1] * 4
