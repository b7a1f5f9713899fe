"""Revenue and order reports over the order item fact.

Money sums skip NULL prices and are NULL when every price in a group is NULL;
no report filters on order status unless it says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.cleaning import REVENUE, month_of
from bazaar.functions.money import line_value, percent, revenue_sum, rounded_ratio
from bazaar.operators.joins import convert_at_day_rates

CLOSED_STATUSES = ("CANCELLED", "REFUNDED")


def monthly_revenue(wide: DataFrame) -> DataFrame:
    """Revenue and distinct orders per month, category and country (NULL is a group)."""
    return newest_months_first(group_revenue(wide))


def group_revenue(wide: DataFrame, *by: str) -> DataFrame:
    return wide.groupBy(*by, month_of("order_ts").alias("order_month"), "category", "country_code").agg(
        revenue_sum(line_value()).alias("total_revenue_azn"), F.count_distinct("order_id").alias("total_orders"))


def newest_months_first(revenue: DataFrame) -> DataFrame:
    return revenue.orderBy(F.col("order_month").desc(), F.col("total_revenue_azn").desc_nulls_first())


def category_country_mix(monthly: DataFrame) -> DataFrame:
    """Each category's share of its country's AZN revenue in a month, from `monthly_revenue`."""
    country = Window.partitionBy("order_month", "country_code")
    revenue = F.col("total_revenue_azn")
    return monthly.select(
        "order_month", "country_code", "category", revenue.alias("revenue_azn"),
        F.sum(revenue).over(country).cast(REVENUE).alias("country_revenue_azn"),
    ).withColumn("share_pct", percent(F.col("revenue_azn"), F.col("country_revenue_azn")))


def rate_drift_impact(fact: DataFrame, rate_history: DataFrame, start=None, end=None) -> DataFrame:
    """Monthly revenue per currency at the rates valid on each order day and at the newest
    rates, over the items that both can price; start and end bound the order dates."""
    if start is not None:
        fact = fact.where(F.col("order_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        fact = fact.where(F.col("order_date") <= F.lit(str(end)).cast("date"))
    priced = convert_at_day_rates(fact, rate_history)
    both = F.col("unit_price_azn").isNotNull() & F.col("day_price_azn").isNotNull()
    day, newest = (revenue_sum(F.when(both, line_value(price=p))) for p in ("day_price_azn", "unit_price_azn"))
    return priced.groupBy(month_of("order_ts").alias("order_month"), "currency_code").agg(
        F.count_if(both).alias("items"), day.alias("revenue_day_rates_azn"), newest.alias("revenue_newest_rates_azn"),
        (newest - day).cast(REVENUE).alias("drift_azn"), F.count_if(~both).alias("unpriced_items"))


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest spenders. Spend is aggregated per customer before the join to
    the dimension, so a customer holding many items is a single row there."""
    return biggest_spenders(customer_spend(fact), dim_customer, k)


def customer_spend(fact: DataFrame, *by: str) -> DataFrame:
    return fact.groupBy(*by, "customer_id").agg(
        revenue_sum(line_value()).alias("total_spent_azn"),
        F.count_distinct("order_id").alias("orders_count"),
    )


def biggest_spenders(spend: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of `customer_spend`, with current names and countries."""
    current = dim_customer.where("is_current").select("customer_id", "customer_name", "country_code")
    return (
        spend.join(current, "customer_id", "left")
        .orderBy(F.col("total_spent_azn").desc_nulls_first(), F.col("customer_id").asc())
        .limit(k)
        .select("customer_id", "customer_name", "country_code", "total_spent_azn", "orders_count")
    )


def order_totals(fact: DataFrame, *by: str) -> DataFrame:
    """One row per (by..., order_id) with its AZN total (NULL when no item is priced)."""
    return fact.groupBy(*by, "order_id").agg(revenue_sum(line_value()).alias("order_total"))


def monthly_aov_trend(fact: DataFrame) -> DataFrame:
    """Average and total of per-order totals per month, rounded exactly."""
    return average_order_values(monthly_order_totals(fact))


def monthly_order_totals(fact: DataFrame, *by: str) -> DataFrame:
    """Per (by..., month) the sum of its order totals and the number of priced orders."""
    totals = order_totals(fact.withColumn("order_month", month_of("order_ts")), *by, "order_month")
    return totals.groupBy(*by, "order_month").agg(
        F.sum("order_total").cast(REVENUE).alias("total"), F.count("order_total").alias("priced_orders"))


def average_order_values(per_month: DataFrame) -> DataFrame:
    return per_month.select(
        "order_month",
        rounded_ratio(F.col("total"), F.col("priced_orders")).alias("average_order_value_azn"),
        F.round(F.col("total"), 2).cast(REVENUE).alias("total_monthly_revenue_azn"),
    ).orderBy(F.col("order_month").desc())


def order_status_funnel(fact: DataFrame) -> DataFrame:
    """Distinct orders per status and the share of all distinct orders.

    Status counts and the grand total come from one grouping-sets aggregate; the
    total is attached with a window over that small result (one row per status)."""
    counted = fact.rollup("order_status").agg(
        F.count_distinct("order_id").alias("unique_orders"), F.grouping_id().alias("_g")
    )
    return status_shares(counted)


def status_shares(counted: DataFrame) -> DataFrame:
    """Each status's share from orders per status (`_g` 0) and in all (`_g` 1)."""
    grand = F.max(F.when(F.col("_g") == 1, F.col("unique_orders"))).over(Window.partitionBy())
    return (
        counted.withColumn("grand_total", grand)
        .where(F.col("_g") == 0)
        .select("order_status", "unique_orders", "grand_total",
                percent(F.col("unique_orders"), F.col("grand_total")).alias("rate_pct"))
        .orderBy(F.col("unique_orders").desc())
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    open_rows = ~F.coalesce(F.col("order_status").isin(*CLOSED_STATUSES), F.lit(False))
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        revenue_sum(line_value()).alias("revenue_azn"),
        revenue_sum(F.when(open_rows, line_value())).alias("net_revenue_azn"),
    )


def revenue_rollup(wide: DataFrame) -> DataFrame:
    """Revenue at four levels: month x category x country, month x category,
    month, and a grand total; `level` tells a rolled-up NULL from a NULL value.

    An order counts once at each level, in the first of its groups there. With these marks
    the finest groups hold all counts, so only they are rolled up and no order is copied per level."""
    levels = ["order_month", "category", "country_code"]
    per_order = wide.groupBy("order_id", month_of("order_ts").alias("order_month"), *levels[1:]).agg(F.sum(line_value()).alias("_rev"))
    first = {n: F.row_number().over(Window.partitionBy("order_id", *levels[:n]).orderBy(*levels[n:])) == 1 for n in range(3)}
    counted = {n: F.count_if(F.col(f"_first{n}") & F.col("order_id").isNotNull()).alias(f"_orders{n}") for n in range(3)}
    finest = per_order.withColumns({f"_first{n}": c for n, c in first.items()}).groupBy(*levels).agg(
        F.sum("_rev").alias("_rev"), F.count("order_id").alias("_orders3"), *counted.values())
    rolled = finest.rollup(*levels).agg(
        F.sum("_rev").cast(REVENUE).alias("revenue_azn"), *(F.sum(f"_orders{n}").alias(f"_orders{n}") for n in range(4)),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    orders = F.element_at(F.array(*(f"_orders{n}" for n in (3, 2, 1, 0))), F.col("level") + 1)
    return rolled.withColumn("level", level.cast("int")).select("level", *levels, "revenue_azn", orders.alias("orders"))


def top_products_monthly(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """Per month the k products with the highest AZN revenue (NULL last, ties by id).

    Items are aggregated to (month, product) before ranking and before the
    product attributes are joined."""
    per = fact.groupBy(month_of("order_ts").alias("order_month"), "product_id").agg(
        revenue_sum(line_value()).alias("revenue_azn"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    w = Window.partitionBy("order_month").orderBy(F.col("revenue_azn").desc_nulls_last(),
                                                   F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    current = dim_product.where("is_current").select("product_id", "product_name", "category")
    return ranked.join(current, "product_id", "left").select(
        "order_month", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "category",
        "revenue_azn", "units", "orders",
    )


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: first and last order, counts, spend and average order value.

    Built from per-order and per-day partial aggregates, so a customer with a
    very large share of items never has its rows gathered in one place."""
    per_order = fact.groupBy("customer_id", "order_id").agg(
        revenue_sum(line_value()).alias("order_total"),
        F.count(F.lit(1)).alias("_items"),
        F.min("order_ts").alias("_first"),
        F.max("order_ts").alias("_last"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.min("_first").alias("first_order_ts"),
        F.max("_last").alias("last_order_ts"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("long").alias("items"),
        F.sum("order_total").cast(REVENUE).alias("total_spent_azn"),
        F.sum("order_total").alias("_s"),
        F.count("order_total").alias("_n"),
    )
    days = fact.select("customer_id", "order_date").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_days")
    )
    return per_customer.join(days, "customer_id").select(
        "customer_id", "first_order_ts", "last_order_ts", "orders", "items", "active_days",
        "total_spent_azn", rounded_ratio(F.col("_s"), F.col("_n")).alias("avg_order_value_azn"),
    )


def segment_revenue(wide: DataFrame) -> DataFrame:
    return wide.groupBy(month_of("order_ts").alias("order_month"), "customer_segment").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        revenue_sum(line_value()).alias("revenue_azn"),
    )


def currency_exposure(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_of("order_ts").alias("order_month"), "currency_code").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(line_value(price="original_unit_price")).cast(REVENUE).alias("original_value"),
        revenue_sum(line_value()).alias("value_azn"),
    )


def unconverted_items(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("unit_price_azn").isNull()).groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(line_value(price="original_unit_price")).cast(REVENUE).alias("original_value"),
    )


def order_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        F.sort_array(F.collect_set("order_status")).alias("statuses"),
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("currency_code").cast("int").alias("currencies"),
        revenue_sum(line_value()).alias("total_azn"),
        F.sum(F.col("unit_price_azn").isNull().cast("long")).alias("unpriced_items"),
    )
