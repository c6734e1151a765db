"""Shop sales by buyer, location and product. Refunds are negative sales; duplicates are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillstream.feeds.ip_ranges import IpRanges, load_ranges
from tillstream.feeds.sales import read_geolocated_sales, read_sales
from tillstream.functions.addresses import ip_to_long
from tillstream.functions.amounts import partial_sum_int64, sum_counts, sum_int64
from tillstream.operators.intervals import RangeIndex, find_range_gaps
from tillstream.operators.projection import with_column_once
from tillstream.operators.ranking import top_k
from tillstream.session import materialize
from tillstream.sources.tables import read_table


def aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Return the ``sales`` count and total ``amount`` grouped by ``keys``."""
    grouped = sales.groupBy(*keys)
    return grouped.agg(count("*").alias("sales"), sum_int64("amount").alias("amount"))


def build_buyer_cube(sales: DataFrame, ip_ranges: IpRanges) -> DataFrame:
    """Return sales, amount and exact buyer counts by province and category; nulls mark subtotals.

    Each IP address maps to one province. After pre-aggregating to one row per buyer and category,
    plus one per buyer, the distinct buyer count is a plain row count.
    """
    buyer_totals = sales.groupingSets(
        [["ip", "category"], ["ip"]], "ip", "category"
    ).agg(count("*").alias("sales"), partial_sum_int64("amount").alias("amount"))
    return (
        ip_ranges.locate(buyer_totals)
        .groupingSets([["province", "category"], ["category"]], "province", "category")
        .agg(
            F.sum("sales").alias("sales"),
            sum_int64("amount").alias("amount"),
            count("*").alias("buyers"),
        )
    )


def find_best_sellers(geolocated_sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by sales amount in each province."""
    totals = aggregate_sales(geolocated_sales, "province", "category", "product")
    top_products = top_k(
        totals, [desc("amount"), "category", "product"], k, within=["province"]
    )
    return top_products.select(
        "province", "position", "category", "product", "sales", "amount"
    )


def aggregate_gap_sales(sales: DataFrame, range_lines: DataFrame) -> DataFrame:
    """Return every IP range missing from the lookup table, with its sales totals."""
    gaps = materialize(find_range_gaps(load_ranges(range_lines)))
    sales_with_ip_num = with_column_once(sales, "ip_num", ip_to_long(col("ip")))
    totals_by_ip = (
        RangeIndex(gaps)
        .look_up(sales_with_ip_num, "ip_num", how="inner")
        .groupBy("low", "high", "ip_num")
        .agg(count("*").alias("sales"), partial_sum_int64("amount").alias("amount"))
    )
    return (
        totals_by_ip.unionByName(gaps, allowMissingColumns=True)
        .groupBy(col("low").alias("gap_start"), col("high").alias("gap_end"))
        .agg(
            sum_counts("sales").alias("sales"),
            count("ip_num").alias("addresses"),
            sum_int64("amount").alias("amount"),
        )
    )


def sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total sales amount as a single row."""
    return aggregate_sales(read_sales(spark, data_dir)).drop("sales")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales amount per category, without normalizing category names."""
    return aggregate_sales(read_sales(spark, data_dir), "category").drop("sales")


def sales_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales amount per raw IP address string, including invalid addresses."""
    return aggregate_sales(read_sales(spark, data_dir), "ip").drop("sales")


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales amount per province; IPs that cannot be geolocated form one group."""
    return aggregate_sales(read_geolocated_sales(spark, data_dir), "province").drop(
        "sales"
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, amount and distinct buyers by province and category, with all subtotals."""
    return build_buyer_cube(
        read_sales(spark, data_dir), IpRanges.from_table(spark, data_dir)
    )


def top_products_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products in each province."""
    return find_best_sellers(read_geolocated_sales(spark, data_dir))


def ip_range_gap_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per gap in the IP range lookup table, to help prioritize additions."""
    return aggregate_gap_sales(
        read_sales(spark, data_dir), read_table(spark, data_dir, "ip_range_lines")
    )
