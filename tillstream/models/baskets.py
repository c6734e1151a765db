"""Level-wise frequent itemset mining for products that are bought together.

Each intermediate row holds a frequent itemset from one basket (``products``, space-separated) and
the basket's remaining candidate items (``later``). Infrequent extensions are pruned at each level.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    split,
    try_divide,
)

from tillstream.feeds.sales import read_sales
from tillstream.functions.times import hour_key
from tillstream.operators.lookups import materialize_lookup
from tillstream.session import materialize

_BASKET_KEYS = ["ip", "hour"]


def extract_basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct, non-empty products paid for in each basket (IP address and hour)."""
    purchases = sales.filter((col("amount") > 0) & (col("product") != ""))
    return purchases.select(
        "ip", hour_key("order_time").alias("hour"), "product"
    ).distinct()


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each ``later`` item, keeping the subsequent items as candidates."""
    suffix = F.slice("later", col("place") + 2, array_size("later"))
    return (
        itemsets.select("*", posexplode("later").alias("place", "product"))
        .filter(col("place") + 1 < array_size("later"))
        .select(
            concat_ws(" ", "products", "product").alias("products"),
            suffix.alias("later"),
        )
    )


def _find_frequent_extensions(itemsets: DataFrame, min_count: int) -> DataFrame:
    candidates = itemsets.select("products", explode("later").alias("product"))
    counts = candidates.groupBy("products", "product").agg(count("*").alias("baskets"))
    return materialize(counts.filter(col("baskets") >= min_count))


def _mine_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find itemsets of two or more products that occur in at least ``min_count`` baskets.

    Each itemset is returned as a prefix (``products``) and its last item (``product``).
    """
    itemsets = _extend_itemsets(
        baskets.withColumn("products", lit(None).cast("string"))
    )
    frequent_itemsets = level = _find_frequent_extensions(itemsets, min_count)
    while not level.isEmpty():
        extensions = array_join(collect_list("product"), " ").alias("worth_adding")
        pruned = (
            itemsets.join(
                materialize_lookup(level.groupBy("products").agg(extensions)),
                "products",
            )
            .withColumn("later", array_intersect("later", split("worth_adding", " ")))
            .select("products", "later")
        )
        itemsets = materialize(_extend_itemsets(pruned))
        level = _find_frequent_extensions(itemsets, min_count)
        frequent_itemsets = frequent_itemsets.union(level)
    return frequent_itemsets


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_baskets`` and ``min_support``.

    Infrequent products cannot belong to a frequent itemset and are pruned before baskets are
    collected, so even a gateway IP's basket is bounded by the number of frequent products.
    """
    items = materialize(extract_basket_items(sales))
    num_baskets = items.select(*_BASKET_KEYS).distinct().count()
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))
    frequent_products = (
        items.groupBy("product").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        items.join(materialize_lookup(frequent_products), "product", "left_semi")
        .groupBy(*_BASKET_KEYS)
        .agg(sort_array(collect_list("product")).alias("later"))
        .filter(array_size("later") >= 2)
        .select("later")
    )
    return _mine_itemsets(baskets, min_count).select(
        concat_ws(" ", "products", "product").alias("products"),
        (array_size(split("products", " ")) + 1).alias("set_size"),
        "baskets",
        try_divide("baskets", lit(num_baskets)).alias("support"),
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets from the sales feed with at least 0.1% support and no size cap."""
    return find_frequent_itemsets(read_sales(spark, data_dir))
