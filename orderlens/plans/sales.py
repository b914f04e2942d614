"""Sales reports over loaded order rows.

Every report takes the orders DataFrame and returns a lazy DataFrame.  The
grouping keys are compared exactly unless the name says ``normalized``; NULL is
a group of its own.  Counts of orders count rows with a non-NULL ``order_id``
(repeated rows and repeated ids count each time), revenue is the sum of the
stored ``total_amount`` (never recomputed), means are over non-NULL amounts.

Each aggregation is one ``groupBy().agg()``: Spark computes partial aggregates
in every task before the shuffle, so a hot key such as the largest country or
product sends one partial row per task, not its rows.  Global orderings on the
aggregated result use a range exchange over the (small) groups only.

Reference SQL for DuckDB over the same tables sits beside each report, as
``<REPORT>_SQL``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions import day_text, exact_mean, exact_sum, fold_lower, fold_upper, hour_start, month_text, strip_space, wall_clock
from orderlens.operators import top_k, top_k_per_group


def order_count() -> Column:
    """Rows with a non-NULL order id."""
    return F.count("order_id")


#: Places of a stored amount: price and discount have two each.
AMOUNT_SCALE = 4


def revenue(scale: int | None = None) -> Column:
    """Sum of non-NULL stored amounts; NULL when there are none.  With ``scale`` it is exact, see ``exact_sum``."""
    return exact_sum("total_amount", scale)


def items() -> Column:
    """Sum of non-NULL quantities as a bigint; NULL when there are none."""
    return F.sum("quantity")


def by_revenue(key: str) -> list[Column]:
    """Highest revenue first, NULL revenue last, ties by ``key`` ascending with NULL first."""
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_first(key)]


def _country_measures(scale: int | None = None) -> list[Column]:
    return [order_count().alias("total_orders"), revenue(scale).alias("total_revenue"),
            exact_mean("total_amount", scale).alias("avg_order_value"), items().alias("total_items_sold")]


def country_stats(orders: DataFrame, scale: int | None = None) -> DataFrame:
    """Per exact country text: orders, revenue, mean order value, items; highest revenue first."""
    return orders.groupBy("country").agg(*_country_measures(scale)).orderBy(*by_revenue("country"))


COUNTRY_STATS_SQL = """
SELECT country,
       count(order_id) AS total_orders,
       sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM shop_orders
GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS FIRST
"""


def normalized_country(col: str = "country") -> Column:
    """Country key without surrounding white space, case-folded; NULL for NULL or blank."""
    t = strip_space(col)
    return F.when(t != "", fold_lower(t))


def country_stats_normalized(orders: DataFrame) -> DataFrame:
    """``country_stats`` with countries compared after trimming and case folding."""
    return (orders.withColumn("country", normalized_country())
            .groupBy("country").agg(*_country_measures()).orderBy(*by_revenue("country")))


def _product_measures(scale: int | None = None) -> list[Column]:
    return [order_count().alias("orders_count"), items().alias("total_quantity"),
            revenue(scale).alias("total_revenue")]


def product_stats_all(orders: DataFrame, scale: int | None = None) -> DataFrame:
    """Per exact product code: orders, quantity and revenue, every product."""
    return orders.groupBy("product_id").agg(*_product_measures(scale))


PRODUCT_STATS_ALL_SQL = """
SELECT product_id,
       count(order_id) AS orders_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(total_amount) AS total_revenue
FROM shop_orders
GROUP BY product_id
"""


def top_products(orders: DataFrame, k: int = 10, scale: int | None = None) -> DataFrame:
    """The ``k`` products with the highest revenue, ties by code; exactly ``k`` rows when possible."""
    return top_k(product_stats_all(orders, scale), by_revenue("product_id"), k)


TOP_PRODUCTS_SQL = PRODUCT_STATS_ALL_SQL + """
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST
LIMIT 10
"""


def normalized_product(col: str = "product_id") -> Column:
    """Product code without surrounding white space, upper-cased; NULL for NULL or blank."""
    t = strip_space(col)
    return F.when(t != "", fold_upper(t))


def product_stats_normalized(orders: DataFrame) -> DataFrame:
    """``product_stats_all`` with codes compared after trimming and upper-casing."""
    return (orders.withColumn("product_id", normalized_product())
            .groupBy("product_id").agg(*_product_measures()))


def daily_stats(orders: DataFrame, scale: int | None = None) -> DataFrame:
    """Per calendar day of the order time (``yyyy-MM-dd``): orders and revenue, oldest first."""
    return (orders.groupBy(day_text("order_date").alias("date"))
            .agg(order_count().alias("daily_orders"), revenue(scale).alias("daily_revenue"))
            .orderBy(F.asc_nulls_first("date")))


DAILY_STATS_SQL = """
SELECT strftime(order_date, '%Y-%m-%d') AS date,
       count(order_id) AS daily_orders,
       sum(total_amount) AS daily_revenue
FROM shop_orders
GROUP BY 1
ORDER BY date ASC NULLS FIRST
"""


def monthly_stats(orders: DataFrame) -> DataFrame:
    """Per calendar month (``yyyy-MM``): orders, revenue and items, oldest first."""
    return (orders.groupBy(month_text("order_date").alias("month"))
            .agg(order_count().alias("monthly_orders"), revenue().alias("monthly_revenue"),
                 items().alias("items_sold"))
            .orderBy(F.asc_nulls_first("month")))


MONTHLY_STATS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       count(order_id) AS monthly_orders,
       sum(total_amount) AS monthly_revenue,
       CAST(sum(quantity) AS BIGINT) AS items_sold
FROM shop_orders
GROUP BY 1
ORDER BY month ASC NULLS FIRST
"""


def hourly_stats(orders: DataFrame) -> DataFrame:
    """Per whole hour of the order time: orders and revenue, oldest first."""
    return (orders.groupBy(hour_start("order_date").alias("hour"))
            .agg(order_count().alias("hourly_orders"), revenue().alias("hourly_revenue"))
            .orderBy(F.asc_nulls_first("hour")))


HOURLY_STATS_SQL = """
SELECT date_trunc('hour', order_date) AS hour,
       count(order_id) AS hourly_orders,
       sum(total_amount) AS hourly_revenue
FROM shop_orders
GROUP BY 1
ORDER BY hour ASC NULLS FIRST
"""


def country_daily_stats(orders: DataFrame) -> DataFrame:
    """Per (exact country, calendar day): orders and revenue, by country then day."""
    return (orders.groupBy("country", day_text("order_date").alias("date"))
            .agg(order_count().alias("daily_orders"), revenue().alias("daily_revenue"))
            .orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("date")))


COUNTRY_DAILY_STATS_SQL = """
SELECT country,
       strftime(order_date, '%Y-%m-%d') AS date,
       count(order_id) AS daily_orders,
       sum(total_amount) AS daily_revenue
FROM shop_orders
GROUP BY 1, 2
ORDER BY country ASC NULLS FIRST, date ASC NULLS FIRST
"""


def customer_stats(orders: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, mean order value and items bought."""
    return orders.groupBy("customer_id").agg(
        order_count().alias("total_orders"), revenue().alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"), items().alias("total_items"))


CUSTOMER_STATS_SQL = """
SELECT customer_id,
       count(order_id) AS total_orders,
       sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_items
FROM shop_orders
GROUP BY customer_id
"""


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties by customer id."""
    per_customer = orders.groupBy("customer_id").agg(
        order_count().alias("orders_count"), revenue().alias("total_revenue"))
    return top_k(per_customer, by_revenue("customer_id"), k)


TOP_CUSTOMERS_SQL = """
SELECT customer_id,
       count(order_id) AS orders_count,
       sum(total_amount) AS total_revenue
FROM shop_orders
GROUP BY customer_id
ORDER BY total_revenue DESC NULLS LAST, customer_id ASC
LIMIT 10
"""


def top_products_per_country(orders: DataFrame, k: int = 10) -> DataFrame:
    """Per exact country its ``k`` products with the highest revenue, ranked 1..k."""
    pairs = orders.groupBy("country", "product_id").agg(*_product_measures())
    ranked = top_k_per_group(pairs, ["country"], by_revenue("product_id"), k)
    return ranked.select("country", "rank", "product_id", "orders_count", "total_quantity", "total_revenue")


TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, product_id, orders_count, total_quantity, total_revenue
FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST) AS rank
  FROM (
    SELECT country, product_id,
           count(order_id) AS orders_count,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           sum(total_amount) AS total_revenue
    FROM shop_orders
    GROUP BY country, product_id
  )
)
WHERE rank <= 10
"""


def country_revenue_share(orders: DataFrame) -> DataFrame:
    """Each exact country's revenue and its share of the whole table's revenue.

    The table total is a scalar subquery over the per-country rows: Spark runs
    it once and folds its one value into the projection, so no join is needed.
    """
    per_country = orders.groupBy("country").agg(revenue().alias("total_revenue"))
    total = per_country.agg(F.sum("total_revenue")).scalar()
    share = F.when(total != 0, F.col("total_revenue") / total)
    return (per_country
            .select("country", "total_revenue", share.alias("revenue_share"))
            .orderBy(*by_revenue("country")))


COUNTRY_REVENUE_SHARE_SQL = """
WITH per_country AS (
  SELECT country, sum(total_amount) AS total_revenue FROM shop_orders GROUP BY country
), total AS (
  SELECT sum(total_amount) AS t FROM shop_orders
)
SELECT country, total_revenue,
       CASE WHEN t <> 0 THEN total_revenue / t END AS revenue_share
FROM per_country, total
ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS FIRST
"""


def daily_stats_as_of(orders: DataFrame, cutoff) -> DataFrame:
    """``daily_stats`` over the rows loaded at or before ``cutoff``."""
    return daily_stats(orders.where(F.col("loaded_at") <= wall_clock(cutoff)))


def quarter_starts() -> list[str]:
    """The first day of each quarter from April 2023 to April 2025, as cutoffs at midnight."""
    return [f"{year}-{month:02}-01 00:00:00" for year in (2023, 2024, 2025) for month in (1, 4, 7, 10)][1:10]


def daily_stats_as_of_many(orders: DataFrame, cutoffs: list) -> DataFrame:
    """``daily_stats_as_of`` at each of ``cutoffs``, with the cutoff in front.

    The orders are read and aggregated once, by day and by the first cutoff that
    includes them; only these small sums are then added up for each cutoff.
    """
    times = F.array_distinct(F.array_sort(F.array(*map(wall_clock, cutoffs))))
    sums = (orders.groupBy(day_text("order_date").alias("date"), F.size(F.filter(times, lambda t: t < F.col("loaded_at"))).alias("before"))
                  .agg(order_count().alias("n"), revenue().alias("r")).where(F.col("before") < F.size(times)))
    return (sums.select("date", "n", "r", F.explode(F.slice(times, F.col("before") + 1, F.size(times) - F.col("before"))).alias("cutoff"))
                .groupBy("cutoff", "date").agg(F.sum("n").alias("daily_orders"), F.sum("r").alias("daily_revenue"))
                .orderBy("cutoff", F.asc_nulls_first("date")))


DAILY_STATS_AS_OF_MANY_SQL = """
WITH cutoffs AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2025-04-01', INTERVAL 3 MONTH)) AS cutoff
)
SELECT cutoff, strftime(order_date, '%Y-%m-%d') AS date, count(order_id) AS daily_orders, sum(total_amount) AS daily_revenue
FROM cutoffs JOIN shop_orders ON loaded_at <= cutoff
GROUP BY 1, 2
ORDER BY cutoff, date NULLS FIRST
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in each later month.

    Rows are first reduced to the distinct months of each customer, so a busy
    customer costs no more than any other.
    """
    months = (orders.where(F.col("order_date").isNotNull()).select("customer_id", month_text("order_date").alias("month")).distinct()
                    .groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months")))
    active = (months.select("cohort_month", F.explode("months").alias("active_month"))
                    .groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("active_customers")))
    cohort = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (active.select("cohort_month", "active_month", cohort.alias("cohort_customers"), "active_customers",
                          (F.col("active_customers") / cohort).alias("retention"))
                  .orderBy("cohort_month", "active_month"))


CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS active_month FROM shop_orders WHERE order_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, active_month, cohort_customers, count(*) AS active_customers, count(*) / cohort_customers AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, active_month, cohort_customers
ORDER BY cohort_month, active_month
"""


def late_arrivals_by_day(orders: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per order day: rows, rows loaded more than ``late_after_s`` seconds after ordering, worst delay."""
    delay = F.timestamp_diff("SECOND", F.col("order_date"), F.col("loaded_at"))
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(day_text("order_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > late_after_s).alias("late_rows"),
                 F.max(delay).alias("max_delay_s"))
            .orderBy("date"))


LATE_ARRIVALS_BY_DAY_SQL = """
SELECT strftime(order_date, '%Y-%m-%d') AS date,
       count(*) AS rows,
       count(*) FILTER (WHERE date_diff('second', order_date, loaded_at) > 3600) AS late_rows,
       max(date_diff('second', order_date, loaded_at)) AS max_delay_s
FROM shop_orders
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY date
"""


# --- the three headline reports from one pass ---------------------------------------------------

# grouping_id of each grouping set over (country, product_id, date): a bit is set
# for every column that set does not group by.
_BY_COUNTRY, _BY_PRODUCT, _BY_DAY = 0b011, 0b101, 0b110


def sales_summary(orders: DataFrame) -> DataFrame:
    """Measures per country, per product and per day, from one scan of the orders.

    One ``groupingSets`` aggregation: each row is expanded to its three keys
    inside the task and aggregated partially before the shuffle, so the table
    is read once instead of once per report.  ``gid`` tells the sets apart,
    which keeps a real NULL country, product or day apart from the columns a
    set does not group by.
    """
    keyed = orders.select("order_id", "quantity", "total_amount", "country", "product_id",
                          day_text("order_date").alias("date"))
    return (keyed.groupingSets([["country"], ["product_id"], ["date"]], "country", "product_id", "date")
            .agg(F.grouping_id().alias("gid"), order_count().alias("orders"), revenue().alias("revenue"),
                 F.avg("total_amount").alias("mean_amount"), items().alias("items")))


def reports_from_summary(summary: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """``country_stats``, ``top_products`` (``k`` rows) and ``daily_stats`` taken from ``sales_summary``."""
    def part(gid: int) -> DataFrame:
        return summary.where(F.col("gid") == F.lit(gid))

    country = (part(_BY_COUNTRY)
               .select("country", F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"),
                       F.col("mean_amount").alias("avg_order_value"), F.col("items").alias("total_items_sold"))
               .orderBy(*by_revenue("country")))
    products = top_k(part(_BY_PRODUCT)
                     .select("product_id", F.col("orders").alias("orders_count"),
                             F.col("items").alias("total_quantity"), F.col("revenue").alias("total_revenue")),
                     by_revenue("product_id"), k)
    daily = (part(_BY_DAY)
             .select("date", F.col("orders").alias("daily_orders"), F.col("revenue").alias("daily_revenue"))
             .orderBy(F.asc_nulls_first("date")))
    return {"country_stats": country, "top_products": products, "daily_stats": daily}
