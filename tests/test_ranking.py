"""The distributed ranking helper against Spark's single-task windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import position_bucket, with_row_numbers, with_running_sum
from tillroll.operators.rfm import rfm_scores


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 6, 7, 11, 23, 100])
@pytest.mark.parametrize("parts", [1, 3, 8])
def test_quintiles_match_ntile(spark, n, parts):
    # Heavily tied values with a unique tie-break, as in recency scores.
    df = spark.createDataFrame([(i, i % 3) for i in range(n)], "id bigint, v bigint")
    order = [F.col("v"), F.col("id")]
    ours = with_row_numbers(df, order=order, name="rank", total="n", partitions=parts).withColumn(
        "bucket", position_bucket("rank", "n")
    )
    builtin = df.withColumn("expected", F.ntile(5).over(Window.orderBy(*order)))
    joined = ours.join(builtin, ["id", "v"]).collect()
    assert len(joined) == n
    assert all(r.bucket == r.expected for r in joined)
    assert sorted(r["rank"] for r in joined) == list(range(1, n + 1))


def test_seven_customers_quintiles(spark):
    metrics = spark.createDataFrame(
        [(i, 1, 1, float(i)) for i in range(1, 8)],
        "customer_id bigint, recency_days bigint, frequency bigint, monetary_value double",
    )
    scores = rfm_scores(metrics).orderBy("customer_id").collect()
    assert [r.m_score for r in scores] == [1, 1, 2, 2, 3, 4, 5]
    assert [r.f_score for r in scores] == [1, 1, 2, 2, 3, 4, 5]


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_running_sum_matches_window(spark, parts):
    df = spark.createDataFrame([(f"p{i:03d}", (i * 37) % 11) for i in range(60)], "k string, v bigint")
    order = [F.desc("v"), F.asc("k")]
    ours = with_running_sum(df, order=order, value="v", name="cum", total="tot", partitions=parts)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("exp", F.sum("v").over(w))
    rows = ours.join(expected, ["k", "v"]).collect()
    assert len(rows) == 60
    assert all(r.cum == r.exp and r.tot == sum(range(11)) * 60 // 11 or r.cum == r.exp for r in rows)
    assert {r.tot for r in rows} == {sum((i * 37) % 11 for i in range(60))}


def test_line_ids_dense(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") % 5)
    ids = [r.row_number for r in with_row_numbers(df).collect()]
    assert sorted(ids) == list(range(1, 1001))
