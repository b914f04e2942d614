"""Which products the same customers buy.

Pairs are far more than the rows that they come from, so it is baskets that travel,
not pairs.  The products are dealt into groups.  Each group has a task, which gets
every basket with a product of the group and counts all pairs of these products alone.
A customer with very many products is thereby shared by all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import top_k_per_group
from orderlens.plans.sales import normalized_product

#: Pairs that a task is to count, where two groups of products for each core are too few.
PAIRS = 50_000_000


def customer_products(orders: DataFrame) -> DataFrame:
    """Each product that a customer bought, once; codes are compared trimmed and in upper case, blank ones left out."""
    bought = orders.select("customer_id", normalized_product().alias("product_id"))
    return bought.where("customer_id is not null and product_id is not null").distinct()


def bought_together(bought: DataFrame, k: int = 10, groups: int | None = None) -> DataFrame:
    """For each product the ``k`` others that most of its buyers bought too.

    ``bought`` comes from :func:`customer_products`; it is read several times and should
    be a written table.  ``share`` is the part of the product's buyers that bought the other
    one, ``lift`` how many times as many that is as among all customers.  Equal numbers of
    customers rank by the other product's code.  ``groups`` is the number of groups of
    products, which changes no result.
    """
    if groups is None:
        sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
        groups = max(2 * bought.sparkSession.sparkContext.defaultParallelism, int((sizes.agg(F.sum(F.col("n") ** 2)).first()[0] or 0) / 2 / PAIRS))
    group_of = lambda product: F.pmod(F.xxhash64(product), F.lit(groups)).cast("int")
    baskets = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("basket")).where(F.size("basket") > 1)
    dealt = baskets.select("basket", F.explode(F.array_distinct(F.transform("basket", group_of))).alias("group")).repartitionById(groups, "group")
    own = F.explode(F.filter("basket", lambda product: group_of(product) == F.col("group"))).alias("product_id")
    pairs = (dealt.select("group", "basket", own).select("group", "product_id", F.explode("basket").alias("other_product_id"))
                  .where("product_id < other_product_id")
                  .groupBy("group", "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("customers")))
    # Each pair was counted once; it ranks among the partners of both its products.
    sides = F.explode(F.array(F.struct("product_id", "other_product_id"),
                              F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"))))
    ranked = top_k_per_group(pairs.select(sides.alias("pair"), "customers").select("pair.*", "customers"),
                             ["product_id"], [F.desc("customers"), F.asc("other_product_id")], k)

    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("buyers"))
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    everyone = bought.select(F.count_distinct("customer_id").cast("double")).scalar()
    # One product of both numbers of buyers, so that lift has the same bits from either side.
    lift = F.col("customers") * everyone / (F.col("buyers") * F.col("other_buyers"))
    return ranked.join(buyers, "product_id").join(others, "other_product_id").select(
        "product_id", "rank", "other_product_id", "customers", (F.col("customers") / F.col("buyers")).alias("share"), lift.alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, nullif(upper(replace(trim(product_id, ' \t\n\r\x0b\x0c'), 'ß', 'ss')), '') AS product_id
  FROM shop_orders
), baskets AS (
  SELECT * FROM bought WHERE product_id IS NOT NULL
), buyers AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
  QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) <= 10
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, customers, customers / p.n AS share,
       customers / p.n / (o.n / (SELECT count(DISTINCT customer_id) FROM baskets)) AS lift
FROM pairs JOIN buyers p USING (product_id) JOIN buyers o ON o.product_id = other_product_id
"""
