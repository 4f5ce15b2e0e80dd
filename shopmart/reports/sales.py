"""Sales and profit reports. All statuses are included; cancellations and returns are not deducted.

`lines` is the output of `Star.sold_lines`. Lines are aggregated per product or centre
before joining a dimension, so a best-selling product does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    desc,
    explode,
    grouping_id,
    lit,
    when,
)

from shopmart.functions.dates import to_calendar_date, month_start_from_key, year_month
from shopmart.functions.measures import (
    line_count,
    weighted_line_sum,
    safe_divide,
    sales_measures,
    total,
)
from shopmart.operators.combine import union_all
from shopmart.operators.pairs import find_frequent_pairs
from shopmart.operators.ranking import get_top_n
from shopmart.operators.skew import salted_join

CENTER_KEY = "product_distribution_center_id"
PRODUCT_HIERARCHY = ["department", "category", "brand"]
CUBE_DIMENSIONS = ["year_month", "country", "department", CENTER_KEY]

_SALES_MEASURES = ["line_count", "gmv", "gross_profit"]


def aggregate_by_month(fact: DataFrame, *measures) -> DataFrame:
    """Aggregate a fact by the month of its `created_date_key`, labelled as `year_month`."""
    monthly_metrics = fact.groupBy(
        month_start_from_key("created_date_key").alias("year_month")
    ).agg(*measures)
    return monthly_metrics.withColumn("year_month", year_month("year_month"))


def with_center_name(center_metrics: DataFrame, centers: DataFrame) -> DataFrame:
    metric_cols = [name for name in center_metrics.columns if name != CENTER_KEY]
    return center_metrics.join(centers, CENTER_KEY, "left").select(
        *centers.columns, *metric_cols
    )


def compute_gmv_by_month(lines: DataFrame) -> DataFrame:
    return aggregate_by_month(
        lines,
        line_count().alias("line_count"),
        weighted_line_sum("sale_price").alias("gmv"),
    )


def compute_aov_by_month(orders: DataFrame) -> DataFrame:
    monthly_sales = aggregate_by_month(
        orders,
        F.count(lit(1)).alias("order_count"),
        total("order_total_sale").alias("total_sale"),
    )
    return monthly_sales.withColumn("aov", safe_divide("total_sale", "order_count"))


def compute_sales_by_calendar_day(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute sales for every day in the date dimension, zero-filling days with no sales."""
    daily_sales = lines.groupBy(col("created_date_key").alias("date_key")).agg(
        line_count().alias("line_count"), weighted_line_sum("sale_price").alias("gmv")
    )
    return dates.join(daily_sales, "date_key", "left").fillna(0, ["line_count", "gmv"])


def compute_profit_by_hierarchy(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales and profit over the product hierarchy.

    `level` distinguishes subtotal rows from rows with null attributes.
    """
    product_sales = (
        lines.groupBy("product_id")
        .agg(*sales_measures())
        .join(products, "product_id", "left")
    )
    # Spark's rollup emits no grand total for empty input, so always union in a row of zeros.
    zero_row = lines.sparkSession.range(1, numPartitions=1).select(
        [lit(0).alias(m) for m in _SALES_MEASURES]
    )
    level = len(PRODUCT_HIERARCHY) - bit_count(grouping_id())
    return (
        union_all([product_sales, zero_row])
        .rollup(*PRODUCT_HIERARCHY)
        .agg(
            level.alias("level"), *[F.sum(name).alias(name) for name in _SALES_MEASURES]
        )
        .filter("level = 0 or line_count > 0")
        .select("level", *PRODUCT_HIERARCHY, *_SALES_MEASURES)
    )


def compute_discount_rate(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the discount rate per category from lines with both a sale and a retail price."""
    product_sales = (
        lines.filter(col("sale_price").isNotNull())
        .groupBy("product_id")
        .agg(line_count().alias("lines"), weighted_line_sum("sale_price").alias("sale"))
    )
    return (
        product_sales.join(
            products.filter(col("retail_price").isNotNull()), "product_id"
        )
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("sale").alias("total_sale"),
            F.sum(col("retail_price").cast("double") * col("lines")).alias(
                "total_retail"
            ),
        )
        .withColumn("discount_rate", 1 - safe_divide("total_sale", "total_retail"))
    )


def compute_sales_by_center(lines: DataFrame, centers: DataFrame) -> DataFrame:
    return with_center_name(lines.groupBy(CENTER_KEY).agg(*sales_measures()), centers)


def compute_sales_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        line_count().alias("units_sold"), weighted_line_sum("sale_price").alias("gmv")
    )


def get_top_products(lines: DataFrame, products: DataFrame, count: int) -> DataFrame:
    enriched_sales = compute_sales_by_product(lines).join(
        products, "product_id", "left"
    )
    product_sales = enriched_sales.selectExpr(
        "product_id", "category", "brand", "units_sold as units", "gmv"
    )
    return get_top_n(product_sales, count, desc("units"), asc("product_id"))


def sales_cube(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    hot_product_ids: list[int] | None = None,
) -> DataFrame:
    """Compute sales and exact distinct buyer counts for every grouping set of the dimensions.

    `rolled_up` is a bitmask of the rolled-up dimensions, with the first as the most significant
    bit. A plain cube with a distinct count would shuffle sixteen copies of every row. Instead,
    lines are pre-aggregated, which leaves few rows even for the most active buyer, then
    repartitioned by user and expanded within each partition. Each buyer has one country, so buyer
    counts are additive across countries and country is rolled up last.
    `hot_product_ids` optionally supplies precomputed hot keys for the salted join.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _SALES_MEASURES]
    group_cols = ["rolled_up", *CUBE_DIMENSIONS]
    departments = products.select("product_id", "department")
    user_sales = (
        salted_join(lines, departments, "product_id", "left", hot_product_ids)
        .withColumns(
            {
                "year_month": month_start_from_key("created_date_key"),
                "rolled_up": lit(0),
            }
        )
        .groupBy("user_id", "rolled_up", "year_month", "department", CENTER_KEY)
        .agg(*sales_measures())
        .repartition("user_id")
        .join(users.select("user_id", "country"), "user_id", "left")
    )
    for dimension in ("year_month", "department", CENTER_KEY):
        user_sales = _expand_for_rollup(user_sales, dimension)
    buyer_totals = user_sales.groupBy("user_id", *group_cols).agg(*sum_exprs)
    country_totals = buyer_totals.groupBy(*group_cols).agg(
        *sum_exprs, F.count("user_id").alias("buyers")
    )
    return (
        _expand_for_rollup(country_totals, "country")
        .groupBy(*group_cols)
        .agg(*sum_exprs, F.sum("buyers").alias("buyers"))
        .withColumn("year_month", year_month("year_month"))
        .select(*group_cols, "line_count", "buyers", "gmv", "gross_profit")
    )


def _expand_for_rollup(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: once as is, and once with `dimension` nulled and its rollup bit set."""
    dimension_bit = 1 << CUBE_DIMENSIONS[::-1].index(dimension)
    rollup_flag = col("left_out")
    return df.withColumn("left_out", explode(lit([0, dimension_bit]))).withColumns(
        {
            dimension: when(rollup_flag == 0, col(dimension)),
            "rolled_up": col("rolled_up") + rollup_flag,
        }
    )


def find_co_purchased_products(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Find product pairs that appear together in at least two orders."""
    order_ids = orders.select("order_id").distinct()
    baskets = salted_join(
        lines.select("order_id", "product_id"), order_ids, "order_id", "left_semi"
    )
    return find_frequent_pairs(baskets).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )


def compare_purchase_events_to_orders(
    events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare purchase events and orders by daily count, as they share no join key."""
    purchases = events.filter(col("event_type") == "purchase").select(
        "created_at", "event_type"
    )
    return (
        union_all([purchases, orders.select("created_at", "order_id")])
        .groupBy(to_calendar_date("created_at").alias("date"))
        .agg(
            F.count("event_type").alias("purchase_events"),
            F.count("order_id").alias("order_count"),
        )
        .withColumn("difference", col("purchase_events") - col("order_count"))
    )
