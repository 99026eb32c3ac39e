"""Customer models: acceptance measures on the shared tables."""

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from tillroll.operators import models
from tillroll.plans.model import LineModel

from .oracle import data_dir


@pytest.fixture(scope="module")
def big(spark):
    return LineModel.from_tables(spark, data_dir("sf0.1"))


@pytest.fixture(scope="module")
def small(spark):
    return LineModel.from_tables(spark, data_dir("sf0.01"))


def test_kmeans_cost_near_best_restart(small):
    out = models.customer_kmeans_segments(small.rfm_metrics)
    rows = out.collect()
    assert len(rows) == small.rfm_metrics.count()
    assert {r.cluster for r in rows} <= set(range(6))
    cost = sum(r.distance ** 2 for r in rows)
    logs = small.rfm_metrics.select(
        F.log1p("recency_days").alias("a"), F.log1p("frequency").alias("b"),
        F.log1p(F.greatest("monetary_value", F.lit(0.0))).alias("c"),
    )
    v = VectorAssembler(inputCols=["a", "b", "c"], outputCol="raw").transform(logs)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(v).transform(v)
    best = min(KMeans(k=6, seed=1000 + s).fit(scaled).summary.trainingCost for s in range(10))
    assert cost <= 1.1 * best + 1e-9


def test_churn_auc(big):
    _, score = models.churn_training_set(big.fact)
    probs = models.churn_propensity(big.fact).join(score.select("customer_id", "churned"), "customer_id")
    assert probs.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churned").evaluate(probs)
    assert auc >= 0.70


def test_value_forecast_rank_and_total(big):
    _, score = models.churn_training_set(big.fact)
    pdf = models.customer_value_forecast(big.fact).join(
        score.select("customer_id", "future_revenue"), "customer_id"
    ).toPandas()
    assert (pdf.predicted_revenue >= 0).all()
    assert pdf.predicted_revenue.rank().corr(pdf.future_revenue.rank()) >= 0.4
    assert abs(pdf.predicted_revenue.sum() - pdf.future_revenue.sum()) <= 0.25 * pdf.future_revenue.sum()


def test_recommendations_are_new_ranked_products(small):
    recs = models.product_recommendations(small.fact)
    bought = models.purchase_counts(small.fact).select("customer_id", "product_id")
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per.where((F.col("n") > 10) | (F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
    # Every buyer gets ten unless fewer than ten codes are left unbought.
    items = bought.select("product_id").distinct().count()
    room = bought.groupBy("customer_id").agg(F.least(F.lit(10), F.lit(items) - F.count("*")).alias("room"))
    got = room.join(per, "customer_id", "left").where(F.coalesce("n", F.lit(0)) != F.col("room"))
    assert got.count() == 0
    assert all(r.product_id[0].isdigit() for r in recs.select("product_id").distinct().collect())


def test_monthly_forecast(small):
    out = models.monthly_revenue_forecast(small.monthly_performance, small.fact).orderBy("months_ahead").collect()
    assert [r.months_ahead for r in out] == [1, 2, 3]
    assert all(r.forecast_revenue > 0 for r in out)


def test_recommendations_beat_popularity_on_hold_out(big):
    """Hold out each repeat buyer's last sale month; count buyers who buy a
    recommended, not previously bought product in it."""
    from tillroll.functions.dates import month_start

    lines = big.fact.where(F.col("is_sale") & F.col("customer_id").isNotNull() & models.is_merchandise())
    lines = lines.withColumn("month", month_start("invoice_date"))
    span = lines.groupBy("customer_id").agg(F.max("month").alias("hold"), F.min("month").alias("first"))
    lines = lines.join(span, "customer_id").where(F.col("hold") > F.col("first"))
    train = lines.where(F.col("month") < F.col("hold"))
    seen = train.select("customer_id", "product_id").distinct()
    fresh = (
        lines.where(F.col("month") == F.col("hold"))
        .select("customer_id", "product_id")
        .distinct()
        .join(seen, ["customer_id", "product_id"], "left_anti")
    )
    buyers = train.select("customer_id").distinct()

    def hit_rate(recs):
        return recs.join(fresh, ["customer_id", "product_id"]).select("customer_id").distinct().count() / buyers.count()

    counts = models.purchase_counts(train)
    popular = counts.groupBy("product_id").agg(F.sum("purchases").alias("n")).orderBy(F.desc("n"), "product_id").limit(10)
    baseline = hit_rate(buyers.crossJoin(popular.select("product_id")))
    assert hit_rate(models.recommend_products(counts)) >= 1.15 * baseline


def test_kmeans_sends_one_result_per_core_to_the_driver(spark, monkeypatch):
    fitted = []
    fit = KMeans.fit
    monkeypatch.setattr(models.KMeans, "fit", lambda self, df: fitted.append(df.rdd.getNumPartitions()) or fit(self, df))
    buyers = spark.range(60, numPartitions=30).selectExpr(
        "id as customer_id", "id % 9 as recency_days", "id % 7 as frequency", "cast(id * id as double) as monetary_value"
    )
    assert models.customer_kmeans_segments(buyers, restarts=2).count() == 60
    assert fitted == [spark.sparkContext.defaultParallelism] * 2


def test_recommendations_count_purchases_once(spark):
    read = spark.sparkContext.accumulator(0)
    # Purchases made up for the test: 12 buyers, each with 5 of 20 products.
    bought = [(b, f"{(b + 3 * i) % 20}A", 1.0) for b in range(12) for i in range(5)]
    rows = spark.sparkContext.parallelize(bought, 2).map(lambda row: (read.add(1), row)[1])
    counts = spark.createDataFrame(rows, "customer_id long, product_id string, purchases float")
    out = models.recommend_products(counts, n=3).collect()
    assert len(out) == 36 and not {(r.customer_id, r.product_id) for r in out} & {row[:2] for row in bought}
    assert read.value == len(bought)
