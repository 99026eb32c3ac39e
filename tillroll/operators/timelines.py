"""What came before and what changed since: matches, versions and movements over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_start
from tillroll.functions.numeric import ratio, round_amount
from tillroll.operators.fact import modelled
from tillroll.operators.ranking import position_bucket, with_row_numbers
from tillroll.operators.rfm import segment_of
from tillroll.session import broadcast_if_small


def returns_matched_to_sales(fact: DataFrame) -> DataFrame:
    """Each returned line with the buyer's latest earlier sale of the same product.

    Lines without a customer or product are left out; one sale can answer several
    returns.  A buyer's history of a product is looked through month by month: the
    last sale of the months before is carried into each month, so that even an
    account with a large share of all lines is spread over many tasks.
    """
    key = ["customer_id", "product_id"]
    known = fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    known = known.withColumn("_month", month_start("invoice_date"))
    sale = F.struct(F.col("invoice_date").alias("sale_date"), F.col("invoice_id").alias("sale_invoice_id"))
    # Of the sales at one moment only the one with the greatest invoice can be matched.
    sales = known.where("is_sale").groupBy(*key, "_month", "invoice_date").agg(F.max(sale).alias("_sale"))
    returns = known.where("is_return").select(*key, "_month", "invoice_date", "invoice_id", "quantity", "return_value")
    events = returns.withColumn("_is_sale", F.lit(False)).unionByName(
        sales.withColumn("_is_sale", F.lit(True)), allowMissingColumns=True
    )
    # At the same moment returns come first, so they only see earlier sales.
    in_month = Window.partitionBy(*key, "_month").orderBy("invoice_date", "_is_sale")
    seen = events.withColumn("_same_month", F.last("_sale", ignorenulls=True).over(in_month)).where("not _is_sale")
    months_before = Window.partitionBy(*key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*key, "_month").agg(F.max("_sale").alias("_last")).select(
        *key, "_month", F.last("_last", ignorenulls=True).over(months_before).alias("_carried")
    )
    match = F.coalesce("_same_month", "_carried")
    return seen.join(carried, [*key, "_month"]).withColumn("_match", match).select(
        "invoice_id", "invoice_date", *key, "quantity", "return_value", "_match.sale_invoice_id", "_match.sale_date",
        F.datediff(day_of("invoice_date"), day_of("_match.sale_date")).cast("bigint").alias("days_to_return"),
    )


def kept_deliveries(first: DataFrame, later: DataFrame) -> DataFrame:
    """All lines of ``first`` and those lines of ``later`` whose file ``first`` doesn't hold."""
    files = broadcast_if_small(first.select("source_file").distinct())
    return first.unionByName(later.join(files, "source_file", "left_anti"))


def revenue_restatements(staged: DataFrame) -> DataFrame:
    """Each month's revenue and orders as known at the start of every later month.

    ``staged`` holds the lines of all kept files.  A line counts from the first
    month's start after it was loaded; an order counts once, from its first line on.
    """
    as_of = lambda t: F.add_months(month_start(t), 1)
    sales = modelled(staged).where("is_sale").select(
        month_start("invoice_date").alias("month"), "invoice_id", "sales_revenue",
        F.greatest(as_of("loaded_at"), as_of("invoice_date")).alias("as_of"),
    )
    # Lines of an order in one delivery month are one row from here on.
    orders = sales.groupBy("month", "invoice_id", "as_of").agg(F.sum("sales_revenue").alias("_revenue"))
    first = F.min("as_of").over(Window.partitionBy("month", "invoice_id"))
    arrived = orders.withColumn("_new", F.col("as_of") == first).groupBy("month", "as_of").agg(
        F.sum("_revenue").alias("_revenue"), F.count_if("_new").alias("_orders")
    )
    # From here on there is one row for each month and reporting date.
    last = staged.agg(as_of(F.max("loaded_at")).alias("_last"))
    dates = arrived.groupBy("month").agg(F.min("as_of").alias("_first")).crossJoin(F.broadcast(last)).select(
        "month", F.explode(F.sequence("_first", F.greatest("_first", "_last"), F.expr("interval 1 month"))).alias("as_of")
    )
    by_date = Window.partitionBy("month").orderBy("as_of")
    so_far = lambda c: F.sum(c).over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    revenue = F.round(so_far("_revenue"), 2)
    known = dates.join(arrived, ["month", "as_of"], "left").select(
        "month", "as_of", revenue.alias("_revenue"), so_far(F.coalesce("_orders", F.lit(0))).alias("orders")
    )
    change = F.col("_revenue") - F.lag("_revenue").over(by_date)
    return known.select(
        "month", "as_of", F.col("_revenue").cast("double").alias("revenue"), "orders", change.cast("double").alias("revenue_change")
    )


def product_history(staged: DataFrame) -> DataFrame:
    """The names of each stock code and the days from and to which they were used.

    A day's name is the description on most of the code's sale lines (ties: the
    greatest in code-point order); days in a row with the same name are one version.
    """
    named = staged.where(
        F.col("is_sale") & F.col("product_id").isNotNull() & F.col("invoice_date").isNotNull() & (F.col("description") != "")
    )
    counted = named.groupBy("product_id", day_of("invoice_date").alias("valid_from"), "description").agg(F.count("*").alias("n"))
    days = counted.groupBy("product_id", "valid_from").agg(F.max(F.struct("n", "description"))["description"].alias("name"))
    by_day = Window.partitionBy("product_id").orderBy("valid_from")
    changed = days.withColumn("_before", F.lag("name").over(by_day)).where("_before is null or _before != name")
    return changed.select(
        "product_id",
        F.row_number().over(by_day).alias("version"),
        F.col("name").alias("product_description"),
        "valid_from",
        F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"),
    )


def monthly_rfm_metrics(fact: DataFrame) -> DataFrame:
    """RFM measures of each known buyer at the end of every month with fact lines, from their first sale on."""
    months = fact.groupBy(month_start("invoice_date").alias("month")).agg(F.max(day_of("invoice_date")).alias("_last"))
    # One row a month: numbered, and with the snapshot date of all lines so far.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.select(
        "month", F.row_number().over(Window.orderBy("month")).alias("_no"), F.date_add(F.max("_last").over(so_far), 1).alias("_snapshot")
    )
    sales = fact.where(F.col("is_sale") & F.col("customer_id").isNotNull())
    orders = sales.groupBy("customer_id", "invoice_id", month_start("invoice_date").alias("month")).agg(
        F.sum("sales_revenue").alias("_value"), F.max(day_of("invoice_date")).alias("_day")
    )
    first = F.min("month").over(Window.partitionBy("customer_id", "invoice_id"))
    bought = orders.withColumn("_new", F.col("month") == first).groupBy("customer_id", "month").agg(
        F.count_if("_new").alias("_orders"), F.sum("_value").alias("_value"), F.max("_day").alias("_day")
    )
    since = bought.groupBy("customer_id").agg(F.min("month").alias("_since"))
    every = since.join(F.broadcast(months), F.col("month") >= F.col("_since")).drop("_since")
    past = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(bought, ["customer_id", "month"], "left").select(
        "month", F.col("_no").alias("month_no"), "customer_id",
        F.datediff("_snapshot", F.max("_day").over(past)).cast("bigint").alias("recency_days"),
        F.sum(F.coalesce("_orders", F.lit(0))).over(past).alias("frequency"),
        round_amount(F.sum("_value").over(past)).alias("monetary_value"),
    )


def segment_migration(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """How many buyers moved from one RFM segment to another, month by month.

    All months are ranked in one distributed sort for each measure: a buyer's
    position in a month is the position overall less the rows of earlier months.
    """
    scored = monthly_rfm_metrics(fact)
    sizes = None
    for measure, score in (("recency_days", "r_score"), ("frequency", "f_score"), ("monetary_value", "m_score")):
        ranked = with_row_numbers(scored, order=[F.col("month_no"), F.col(measure), F.col("customer_id")], name="_rank", partitions=partitions)
        if sizes is None:  # one row a month
            before = Window.orderBy("month_no").rowsBetween(Window.unboundedPreceding, -1)
            sizes = ranked.groupBy("month_no").agg(F.count("*").alias("_n"))
            sizes = F.broadcast(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
        place = ranked.join(sizes, "month_no").withColumn("_rank", F.col("_rank") - F.col("_before"))
        scored = place.withColumn(score, position_bucket("_rank", "_n")).drop("_rank", "_n", "_before")
    # The most recent buyers come first, and they score highest.
    segments = scored.withColumn("r_score", 6 - F.col("r_score")).withColumn("to_segment", segment_of())
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("month_no"))
    moves = segments.withColumn("from_segment", F.coalesce(before, F.lit("New")))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers"))


def product_repeat_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Merchandise that buyers come back for: repeat buyers and what repeat purchases bring in."""
    merchandise = broadcast_if_small(products.where("product_type = 'Merchandise'").select("product_id"))
    sales = fact.where(F.col("is_sale") & F.col("customer_id").isNotNull()).join(merchandise, "product_id", "left_semi")
    days = sales.groupBy("product_id", "customer_id", day_of("invoice_date").alias("_day")).agg(F.sum("sales_revenue").alias("_value"))
    # A buyer's first day with the product is taken off the whole: no further pass over the days.
    buyers = days.groupBy("product_id", "customer_id").agg(
        (F.count("*") > 1).alias("_repeat"),
        (F.sum("_value") - F.min(F.struct("_day", "_value"))["_value"]).alias("_later"),
    )
    found = buyers.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.count_if("_repeat").alias("repeat_buyers"), F.sum("_later").alias("_later")
    )
    return found.select(
        "product_id", "buyers", "repeat_buyers",
        ratio("repeat_buyers", "buyers", 4).alias("repeat_rate"),
        round_amount("_later").alias("repeat_revenue"),
    )
