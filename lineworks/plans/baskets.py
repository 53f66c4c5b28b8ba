"""Purchase baskets: distinct customers per product and market-basket pairs.

Each ``basket_lines`` row is one basket, ``customer:[product,product,...]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.records import basket_record
from lineworks.operators.aggregates import distinct_count_by_key, distinct_pairs
from lineworks.operators.baskets import association_rules, explode_baskets, pairs_in_rows
from lineworks.operators.ranking import top_n_per_group, top_k
from lineworks.operators.sketches import approx_distinct
from lineworks.session import spread_if_narrow
from lineworks.sources.files import read_table, write_key_value, write_table


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines, spread over the cluster when stored as few splits (each line explodes)."""
    return spread_if_narrow(read_table(spark, tables_dir, "basket_lines"))


def basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product occurrence: ``line_id, pos, customer, product`` (untrimmed)."""
    return explode_baskets(basket_lines(spark, tables_dir), "line", carry=["line_id"])


def distinct_customer_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``customer, product`` pairs over all baskets."""
    return distinct_pairs(basket_items(spark, tables_dir), "customer", "product")


def distinct_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``product, n_distinct``: distinct customers with a basket holding the product."""
    return distinct_count_by_key(basket_items(spark, tables_dir), "product", "customer")


def write_distinct_customers_per_product(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Two-stage job: write the distinct pairs, then ``product<TAB>count`` lines from them.

    The pairs folder (``out/pairs``) is the intermediate output; counting
    reads it back, so the second stage does not re-parse the baskets.
    """
    write_table(distinct_customer_product_pairs(spark, tables_dir), f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    counts = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("n_distinct"))
    write_key_value(counts, f"{out}/counts", "product", "n_distinct")


def distinct_customers_per_product_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`distinct_customers_per_product` after trimming and dropping empty products."""
    items = explode_baskets(basket_lines(spark, tables_dir), "line", trim=True, drop_empty=True)
    return distinct_count_by_key(items, "product", "customer")


def top_products_by_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most distinct customers; ties broken by product."""
    return top_k(distinct_customers_per_product(spark, tables_dir), "n_distinct", ["product"], k)


def product_basket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``product, n_items, n_baskets``: occurrences and baskets holding each product."""
    return basket_items(spark, tables_dir).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("line_id").alias("n_baskets")
    )


def approx_distinct_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per product from mergeable HLL sketches."""
    return approx_distinct(basket_items(spark, tables_dir), "product", "customer")


def basket_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``items``: the non-empty products of each basket, one row per basket."""
    products = basket_record("line")["products"]
    return basket_lines(spark, tables_dir).select(F.filter(products, lambda p: p != "").alias("items"))


def also_bought_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, other, n``: baskets holding both, for every ordered pair of products.

    A basket's items are its distinct non-empty products; repeated lines are
    separate baskets.
    """
    return pairs_in_rows(basket_products(spark, tables_dir), "items")


def also_bought_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, other, n, support, confidence, lift`` for every product pair sharing a basket."""
    return association_rules(basket_products(spark, tables_dir), "items")


def also_bought_top_n(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For each product, partners with dense rank at most ``n`` by shared baskets."""
    return top_n_per_group(also_bought_pairs(spark, tables_dir), "item", "n", n)


def recommendations(owned: DataFrame, companions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products for each customer: ``customer, product, score, rank``.

    ``owned`` holds distinct ``customer, product`` pairs, ``companions`` rows ``item, other, n``.  A
    product's score is the sum of ``n`` over the customer's products that have it as companion; what
    the customer owns is left out, and equal scores are ordered by product.  Scores are added up inside
    each task before customers meet, and only a task's best ``k`` per customer are ranked.
    """
    scores = owned.join(companions, F.col("product") == F.col("item")).groupBy("customer", F.col("other").alias("product")).agg(F.sum("n").alias("score"))
    best = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    new = scores.join(owned, ["customer", "product"], "left_anti")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def customer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought, from what is often bought with theirs."""
    owned = distinct_customer_product_pairs(spark, tables_dir).where("product != ''")
    return recommendations(owned, also_bought_top_n(spark, tables_dir).select("item", "other", "n"))


_PARSED = """
WITH p AS (
  SELECT line_id, line, strpos(line, ':') AS c1 FROM basket_lines),
q AS (
  SELECT line_id, substr(line, 1, c1 - 1) AS customer,
         split_part(substr(line, c1 + 1), ':', 1) AS part FROM p WHERE c1 > 0),
r AS (
  SELECT line_id, customer, part, strpos(part, '[') AS lb,
         length(part) - strpos(reverse(part), ']') + 1 AS rb, strpos(reverse(part), ']') AS rbr FROM q),
s AS (
  SELECT line_id, customer, substr(part, lb + 1, rb - lb - 1) AS listing FROM r
  WHERE lb > 0 AND rbr > 0 AND rb > lb),
t AS (
  SELECT line_id, customer,
    CASE WHEN listing = '' THEN ['']
         WHEN regexp_replace(listing, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(listing, ',+$', ''), ',') END AS products FROM s),
items AS (
  SELECT line_id, CAST(generate_subscripts(products, 1) AS INTEGER) AS pos, customer, unnest(products) AS product
  FROM t)
"""

BASKET_ITEMS_SQL = _PARSED + "SELECT line_id, pos, customer, product FROM items"

DISTINCT_CUSTOMER_PRODUCT_PAIRS_SQL = _PARSED + "SELECT DISTINCT customer, product FROM items"

DISTINCT_CUSTOMERS_PER_PRODUCT_SQL = _PARSED + """
SELECT product, count(DISTINCT customer) AS n_distinct FROM items GROUP BY product
"""

DISTINCT_CUSTOMERS_PER_PRODUCT_TRIMMED_SQL = _PARSED + """
SELECT product, count(DISTINCT customer) AS n_distinct FROM (
  SELECT regexp_replace(customer, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS customer,
         regexp_replace(product, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS product FROM items)
WHERE product <> '' GROUP BY product
"""

TOP_PRODUCTS_BY_CUSTOMERS_SQL = _PARSED + """
SELECT product, count(DISTINCT customer) AS n_distinct FROM items GROUP BY product
ORDER BY n_distinct DESC, product LIMIT 10
"""

PRODUCT_BASKET_COUNTS_SQL = _PARSED + """
SELECT product, count(*) AS n_items, count(DISTINCT line_id) AS n_baskets FROM items GROUP BY product
"""

ALSO_BOUGHT_PAIRS_SQL = _PARSED + """
, b AS (SELECT DISTINCT line_id, product FROM items WHERE product <> '')
SELECT x.product AS item, y.product AS other, count(*) AS n
FROM b x JOIN b y ON x.line_id = y.line_id AND x.product <> y.product GROUP BY 1, 2
"""

ALSO_BOUGHT_TOP_N_SQL = _PARSED + """
, b AS (SELECT DISTINCT line_id, product FROM items WHERE product <> ''),
pairs AS (SELECT x.product AS item, y.product AS other, count(*) AS n
  FROM b x JOIN b y ON x.line_id = y.line_id AND x.product <> y.product GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY item ORDER BY n DESC) AS INTEGER) AS rank FROM pairs)
WHERE rank <= 5
"""

ALSO_BOUGHT_RULES_SQL = _PARSED + """
, b AS (SELECT DISTINCT line_id, product FROM items WHERE product <> ''),
pairs AS (SELECT x.product AS item, y.product AS other, count(*) AS n
  FROM b x JOIN b y ON x.line_id = y.line_id AND x.product <> y.product GROUP BY 1, 2),
per AS (SELECT product, count(*) AS c FROM b GROUP BY product),
total AS (SELECT count(DISTINCT line_id) AS g FROM b)
SELECT p.item, p.other, p.n, p.n / t.g AS support, p.n / pi.c AS confidence,
       p.n * t.g / (pi.c * po.c) AS lift
FROM pairs p JOIN per pi ON pi.product = p.item JOIN per po ON po.product = p.other, total t
"""

CUSTOMER_RECOMMENDATIONS_SQL = _PARSED + """
, b AS (SELECT DISTINCT line_id, product FROM items WHERE product <> ''),
pairs AS (SELECT x.product AS item, y.product AS other, count(*) AS n
  FROM b x JOIN b y ON x.line_id = y.line_id AND x.product <> y.product GROUP BY 1, 2),
near AS (SELECT * FROM pairs QUALIFY dense_rank() OVER (PARTITION BY item ORDER BY n DESC) <= 5),
owned AS (SELECT DISTINCT customer, product FROM items WHERE product <> ''),
scores AS (SELECT customer, other AS product, CAST(sum(n) AS BIGINT) AS score FROM owned JOIN near ON item = product GROUP BY 1, 2)
SELECT customer, product, score, CAST(row_number() OVER (PARTITION BY customer ORDER BY score DESC, product) AS INTEGER) AS rank
FROM scores ANTI JOIN owned USING (customer, product) QUALIFY rank <= 10
"""
