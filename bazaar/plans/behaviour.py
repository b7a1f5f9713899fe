"""Customer and product behaviour over the order item fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.cleaning import REVENUE, epoch_micros, month_of
from bazaar.functions.money import line_value, percent, revenue_sum
from bazaar.operators.ranking import quintile_score
from bazaar.session import materialize

VALUE_BANDS = (0, 10, 50, 100, 500, 1000, 5000)


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(month_of("order_ts").alias("order_month"), "customer_id").agg(
        F.count_distinct("order_id").alias("_orders"))
    return per.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum((F.col("_orders") >= 2).cast("long")).alias("repeat_buyers"),
    ).withColumn("repeat_rate_pct", percent(F.col("repeat_buyers"), F.col("buyers")))


def signup_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohorts by signup month; activity is pre-reduced to distinct (customer,
    month) pairs before the join."""
    cohorts = customers.where(F.col("signup_date_ts").isNotNull()).select(
        "customer_id", month_of("signup_date_ts").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = fact.select("customer_id", month_of("order_ts").alias("order_month")).distinct()
    counts = active.join(cohorts, "customer_id").groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def rfm_base(fact: DataFrame) -> DataFrame:
    """Per buying customer: recency in days to the day after the last order day,
    distinct orders and AZN spend (0 when nothing was priced)."""
    per = materialize(fact.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(line_value()).alias("_m"),
    ))  # read again for the last order day, so that the fact is worked out once
    ref = per.agg(F.date_add(F.max("_last"), 1)).scalar()
    return per.select(
        "customer_id",
        F.datediff(ref, F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        F.coalesce(F.col("_m"), F.lit(0)).cast(REVENUE).alias("monetary"),
    )


def rfm_scores(fact: DataFrame) -> DataFrame:
    # the per-customer base feeds three rank computations; materialise it once
    base = materialize(rfm_base(fact))
    scored = quintile_score(base, "recency_days", "_r")
    scored = quintile_score(scored, "frequency", "f_score")
    scored = quintile_score(scored, "monetary", "m_score")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        (F.lit(6) - F.col("_r")).cast("int").alias("r_score"), "f_score", "m_score",
        F.concat((F.lit(6) - F.col("_r")).cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id").agg(revenue_sum(line_value()).alias("total"))


def order_value_histogram(fact: DataFrame) -> DataFrame:
    totals = order_totals(fact)
    band = F.lit(None).cast("int")
    for b in VALUE_BANDS:
        band = F.when(F.col("total") >= b, F.lit(b)).otherwise(band)
    counted = totals.groupBy(band.alias("band_lower")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast(REVENUE).alias("revenue_azn"))
    bands = fact.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(b) for b in VALUE_BANDS])).alias("band_lower"))
    fixed = bands.join(counted, "band_lower", "left").select(
        "band_lower", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue_azn", F.lit(0).cast(REVENUE)).alias("revenue_azn"))
    unpriced = counted.where(F.col("band_lower").isNull()).select(
        "band_lower", "orders", F.lit(None).cast(REVENUE).alias("revenue_azn"))
    return fixed.unionByName(unpriced)


def basket_pairs(fact: DataFrame, min_support: float = 0.0005) -> DataFrame:
    """Product pairs bought in the same order, with support, confidence and lift.

    A kept pair needs pair_orders >= max(2, min_support * n), which both of its
    products must reach alone (Apriori). Only such frequent products enter the
    self-join, and there are at most 1 / min_support of them, a proven bound
    that makes the frequent set safe to broadcast."""
    baskets = fact.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    n = fact.agg(F.count_distinct("order_id")).scalar()
    floor = F.greatest(F.lit(2.0), F.lit(min_support) * n)
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_x"))
    frequent = counts.where(F.col("orders_x") >= floor)
    fb = baskets.join(F.broadcast(frequent.select("product_id")), "product_id")
    a = fb.select("order_id", F.col("product_id").alias("product_a"))
    b = fb.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
        .where((F.col("pair_orders") >= 2) & (F.col("pair_orders") >= F.lit(min_support) * n))
    )
    fa = F.broadcast(frequent.select(F.col("product_id").alias("product_a"), F.col("orders_x").alias("orders_a")))
    fbb = F.broadcast(frequent.select(F.col("product_id").alias("product_b"), F.col("orders_x").alias("orders_b")))
    joined = pairs.join(fa, "product_a").join(fbb, "product_b")
    pc = F.col("pair_orders").cast("double")
    return joined.select(
        "product_a", "product_b", "pair_orders",
        (pc / n).alias("support"),
        (pc / F.col("orders_a")).alias("confidence_ab"),
        (pc / F.col("orders_b")).alias("confidence_ba"),
        (pc * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def days_between_orders(fact: DataFrame) -> DataFrame:
    """Typical and longest gap between a customer's consecutive orders.

    The mean gap telescopes to (last - first) / (orders - 1). The longest gap is
    found in two levels so that no task holds all orders of one customer:
    gaps inside a (customer, hour) come from a window over that hour's orders,
    gaps across hours from a window over the customer's per-hour first and
    last order (one row per active hour)."""
    orders = fact.groupBy("order_id").agg(
        F.min("order_ts").alias("t"), F.min("customer_id").alias("customer_id"))
    us = epoch_micros("t")
    orders = orders.withColumn("_us", us).withColumn("_day", F.date_trunc("hour", F.col("t")))
    w_day = Window.partitionBy("customer_id", "_day").orderBy("_us")
    inside = orders.withColumn("_gap", F.col("_us") - F.lag("_us").over(w_day)).groupBy(
        "customer_id").agg(F.max("_gap").alias("_in"))
    days = orders.groupBy("customer_id", "_day").agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"))
    w_cust = Window.partitionBy("customer_id").orderBy("_day")
    across = days.withColumn("_gap", F.col("_lo") - F.lag("_hi").over(w_cust)).groupBy("customer_id").agg(
        F.max("_gap").alias("_x"), F.min("_lo").alias("_first"), F.max("_hi").alias("_last"))
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.max("t").alias("last_order_ts"))
    day_us = F.lit(86400.0 * 1e6)
    return (
        counts.where(F.col("orders") >= 2).join(across, "customer_id").join(inside, "customer_id")
        .select(
            "customer_id", "orders",
            ((F.col("_last") - F.col("_first")) / day_us / (F.col("orders") - 1)).alias("mean_gap_days"),
            (F.greatest(F.coalesce("_in", F.lit(0)), F.coalesce("_x", F.lit(0))) / day_us).alias("max_gap_days"),
            "last_order_ts",
        )
    )


def cancellation_rate_by_product(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("product_id", "order_id").agg(
        F.max(F.coalesce(F.col("order_status") == "CANCELLED", F.lit(False)).cast("int")).alias("_c"),
        F.max(F.coalesce(F.col("order_status") == "REFUNDED", F.lit(False)).cast("int")).alias("_r"),
    )
    return per.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_c").cast("long").alias("cancelled_orders"),
        F.sum("_r").cast("long").alias("refunded_orders"),
    ).withColumn("cancel_rate_pct",
                 percent(F.col("cancelled_orders") + F.col("refunded_orders"), F.col("orders")))


def price_realization(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Charged prices against current catalog prices. Items are first reduced to
    (product, currency, price) counts, so the join sees each charged price once."""
    charged = fact.groupBy("product_id", "currency_code", "original_unit_price").agg(
        F.count(F.lit(1)).alias("_n"))
    catalog = dim_product.where("is_current").where(F.col("unit_price") > 0).select(
        "product_id", F.col("currency_code").alias("_cc"), F.col("unit_price").alias("_cat"))
    j = charged.join(catalog, "product_id").where(F.col("currency_code") == F.col("_cc"))
    ratio = F.col("original_unit_price").cast("double") / F.col("_cat").cast("double")
    return j.groupBy("product_id").agg(
        F.sum("_n").cast("long").alias("items"),
        (F.sum(ratio * F.col("_n")) / F.sum("_n")).alias("mean_ratio"),
        F.sum(F.when(F.col("original_unit_price") < F.col("_cat"), F.col("_n")).otherwise(0)).cast("long")
        .alias("below_catalog"),
        F.sum(F.when(F.col("original_unit_price") > F.col("_cat"), F.col("_n")).otherwise(0)).cast("long")
        .alias("above_catalog"),
    )


def hourly_order_profile(fact: DataFrame) -> DataFrame:
    orders = fact.groupBy("order_id").agg(F.min("order_ts").alias("t"), revenue_sum(line_value()).alias("total"))
    return orders.groupBy(
        (F.weekday("t") + 1).cast("int").alias("weekday"), F.hour("t").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast(REVENUE).alias("revenue_azn"))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month, first-time and returning buyers. The first month of a customer
    comes from a window over its per-month rows, not over its items."""
    per = fact.groupBy("customer_id", month_of("order_ts").alias("order_month")).agg(
        revenue_sum(line_value()).alias("_rev"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    flagged = per.withColumn("_new", F.col("order_month") == first)
    return flagged.groupBy("order_month").agg(
        F.sum(F.col("_new").cast("long")).alias("new_customers"),
        F.sum((~F.col("_new")).cast("long")).alias("returning_customers"),
        F.sum(F.when(F.col("_new"), F.col("_rev"))).cast(REVENUE).alias("new_revenue_azn"),
        F.sum(F.when(~F.col("_new"), F.col("_rev"))).cast(REVENUE).alias("returning_revenue_azn"),
    )


def approx_distinct_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (relative standard
    deviation `rsd`); sketches merge across partitions without a shuffle of ids."""
    return fact.groupBy(month_of("order_ts").alias("order_month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per month from a
    Greenwald-Khanna summary (rank error about 1 / accuracy); each estimate is
    an actual order total."""
    totals = fact.groupBy(month_of("order_ts").alias("order_month"), "order_id").agg(
        revenue_sum(line_value()).alias("total")).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "order_month", "orders", *[F.col("_q")[i].cast(REVENUE).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products sold in at least `share` of a month's item rows. Counts come from
    a partially aggregated (month, product) count, so they are exact; month
    totals come from a second aggregate with one row per month."""
    monthly = fact.withColumn("order_month", month_of("order_ts"))
    per = monthly.groupBy("order_month", "product_id").agg(F.count(F.lit(1)).alias("items_estimate"))
    totals = monthly.groupBy("order_month").agg(F.count(F.lit(1)).alias("month_items"))
    return per.join(F.broadcast(totals), "order_month").where(
        F.col("items_estimate") >= F.lit(share) * F.col("month_items")
    ).select("order_month", "product_id", "month_items", "items_estimate")
