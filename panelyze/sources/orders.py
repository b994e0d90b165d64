"""Indicator panels derived from an order book.

Three indicators per entity and calendar year of the order date, in the
normalised panel layout (ref_area, ref_area_name, indicator_id, indicator_name,
time_period as text, obs_value):

* ``REVENUE``: sum of order prices, each rounded to whole cents (halves away
  from zero) and summed as integers, then divided by 100; NULL prices skipped.
* ``ORDERS``: number of orders.
* ``URGENT``: number of orders with priority ``1-URGENT`` (lower is better).

Orders are aggregated per customer and year *before* any join, so the shuffle
carries one partial row per customer-year instead of every order, and a
customer with a huge share of the orders is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.operators.common import bounded_broadcast

ORDER_INDICATORS = ("REVENUE", "ORDERS", "URGENT")
# Indicators of the order panels where a lower value is better.
ORDER_LOWER_IS_BETTER = ("URGENT",)
# Shock window that fits the order book's date range.
ORDER_BASELINE_YEARS = (1995, 1996)
ORDER_SHOCK_YEAR = 1997
ORDER_RECOVERY_YEAR = 2000


def _customer_years(orders: DataFrame) -> DataFrame:
    """Partial sums per customer and year: cents (NULL if no price), orders, urgent orders."""
    cents = F.round(F.col("o_totalprice") * 100).cast("long")
    return (
        orders.where(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())
        .groupBy("o_custkey", F.year("o_orderdate").alias("_year"))
        .agg(
            F.sum(cents).alias("_cents"),
            F.count(F.lit(1)).alias("_orders"),
            F.count(F.when(F.col("o_orderpriority") == "1-URGENT", F.lit(1))).alias("_urgent"),
        )
    )


def _to_panel(agg: DataFrame, entity: str) -> DataFrame:
    values = agg.select(
        F.col(entity).alias("ref_area"),
        F.col("_year").cast("string").alias("time_period"),
        (F.col("_cents").cast("double") / 100).alias("REVENUE"),
        F.col("_orders").cast("double").alias("ORDERS"),
        F.col("_urgent").cast("double").alias("URGENT"),
    )
    long = values.unpivot(["ref_area", "time_period"], list(ORDER_INDICATORS), "indicator_id", "obs_value")
    return long.select(
        "ref_area",
        F.col("ref_area").alias("ref_area_name"),
        "indicator_id",
        F.col("indicator_id").alias("indicator_name"),
        "time_period",
        "obs_value",
    )


def customer_indicator_panel(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Sparse customer x indicator x year panel; the area code is the customer key as text."""
    per_customer = _customer_years(orders)
    known = customer.select(F.col("c_custkey").alias("o_custkey")).where(F.col("o_custkey").isNotNull())
    matched = per_customer.join(known, "o_custkey", "left_semi")
    return _to_panel(matched.withColumn("_entity", F.col("o_custkey").cast("string")), "_entity")


def order_indicator_panel(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Nation x indicator x year panel; the area code and name are the nation name."""
    per_customer = _customer_years(orders)
    cust = customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    nations = bounded_broadcast(nation.select("n_nationkey", "n_name"))
    placed = per_customer.join(cust, "o_custkey").join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
    per_nation = placed.groupBy("n_name", "_year").agg(
        F.sum("_cents").alias("_cents"), F.sum("_orders").alias("_orders"), F.sum("_urgent").alias("_urgent")
    )
    return _to_panel(per_nation, "n_name")


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------


def _sql_unpivot(per_entity: str) -> str:
    return f"""
    WITH per AS ({per_entity})
    SELECT ref_area, ref_area AS ref_area_name, 'REVENUE' AS indicator_id, 'REVENUE' AS indicator_name,
           CAST(y AS VARCHAR) AS time_period, cents / 100.0::DOUBLE AS obs_value FROM per
    UNION ALL
    SELECT ref_area, ref_area, 'ORDERS', 'ORDERS', CAST(y AS VARCHAR), CAST(orders AS DOUBLE) FROM per
    UNION ALL
    SELECT ref_area, ref_area, 'URGENT', 'URGENT', CAST(y AS VARCHAR), CAST(urgent AS DOUBLE) FROM per"""


ORDER_INDICATOR_PANEL_SQL = _sql_unpivot("""
  SELECT n.n_name AS ref_area, year(o.o_orderdate) AS y,
         CAST(sum(CAST(round(o.o_totalprice * 100) AS BIGINT)) AS DOUBLE) AS cents,
         count(*) AS orders, count(*) FILTER (WHERE o.o_orderpriority = '1-URGENT') AS urgent
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
  WHERE o.o_orderdate IS NOT NULL
  GROUP BY n.n_name, year(o.o_orderdate)""")

CUSTOMER_INDICATOR_PANEL_SQL = _sql_unpivot("""
  SELECT CAST(c.c_custkey AS VARCHAR) AS ref_area, year(o.o_orderdate) AS y,
         CAST(sum(CAST(round(o.o_totalprice * 100) AS BIGINT)) AS DOUBLE) AS cents,
         count(*) AS orders, count(*) FILTER (WHERE o.o_orderpriority = '1-URGENT') AS urgent
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
  WHERE o.o_orderdate IS NOT NULL
  GROUP BY c.c_custkey, year(o.o_orderdate)""")
