"""DuckDB SQL that states, independently of the Spark plans, what several jobs
return. Each file is one query over the raw tables registered as views under
their names; `layers.sql` holds the shared clean-order, rate and fact steps.
The test suite runs them and compares the results with the Spark jobs."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
QUERIES = ("silver_orders_all", "fact_order_items_all", "monthly_aov_trend", "order_status_funnel",
           "daily_revenue", "currency_exposure", "unconverted_items",
            "customer_history_replay", "monthly_revenue",
           "top_customers", "repeat_purchase_rate", "order_summary", "revenue_rollup",
           "customer_lifetime_value", "rfm_scores", "basket_pairs", "days_between_orders",
           "cancellation_rate_by_product", "hourly_order_profile", "new_vs_returning_customers",
           "segment_revenue", "top_products_monthly", "product_history_replay", "dim_customer",
           "rejected_order_lines", "signup_cohort_retention", "price_realization",
           )


def query_sql(name: str) -> str:
    """The full DuckDB statement of a query: the shared layers, then its body."""
    return (HERE / "layers.sql").read_text() + "\n" + (HERE / f"{name}.sql").read_text()
