"""Job entry points, one per report.

`folder` is either a built warehouse, whose stored marts are read, or a folder of raw tables, from
which only the models that the report needs are derived. To keep several reports consistent,
pass them the same open `Star` instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmart.models import orders
from shopmart.models.dimensions import PINNED_TODAY
from shopmart.models.star import Source, Star
from shopmart.operators.skew import find_hot_keys
from shopmart.reports import (
    adhoc,
    attribution,
    customers,
    operations,
    sales,
    stock,
    traffic,
)
from shopmart.sources.table import get_output_table

# Default request for `bi_adhoc_query`, combining sales and web traffic measures.
EXAMPLE_REQUEST = adhoc.Request(
    measures=["gmv", "gross_profit", "orders", "aov", "sessions", "cvr", "page_views"],
    dimensions=["year_month", "country"],
    filters={"user_type": ["registered", "inferred"]},
)


def kpi_gmv_by_month(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute order line count and gross merchandise value per month.

    Lines are grouped by their own creation month, which may differ from the order's.
    """
    return sales.compute_gmv_by_month(Star.open(spark, folder).sold_lines())


def kpi_aov_by_month(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute average order value per month; orders with no lines have a value of 0."""
    return sales.compute_aov_by_month(Star.open(spark, folder).order_sales)


def kpi_profit_by_hierarchy(spark: SparkSession, folder: Source) -> DataFrame:
    """Roll up sales and gross profit by department, category and brand, with all subtotals.

    `level` ranges from 0 (grand total) to 3 (brand). Products missing from the catalogue are
    grouped under null attributes, so every level sums to the same totals.
    """
    star = Star.open(spark, folder)
    return sales.compute_profit_by_hierarchy(
        star.sold_lines(with_units=True), star.dim_products
    )


def kpi_discount_rate(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the discount rate relative to catalogue prices, per category."""
    star = Star.open(spark, folder)
    return sales.compute_discount_rate(star.sold_lines(), star.dim_products)


def kpi_sales_by_center(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute sales and gross profit by the distribution centre that stocked each sold unit."""
    star = Star.open(spark, folder)
    return sales.compute_sales_by_center(
        star.sold_lines(with_units=True), star.dim_distribution_centers
    )


def kpi_top_products(
    spark: SparkSession, folder: Source, count: int = 100
) -> DataFrame:
    """Return the top products by units sold.

    Ties are broken by lowest product id. Products missing from the catalogue are included.
    """
    star = Star.open(spark, folder)
    return sales.get_top_products(star.sold_lines(), star.dim_products, count)


def kpi_purchase_vs_orders(spark: SparkSession, folder: Source) -> DataFrame:
    """Compare daily purchase event and order counts to monitor tracking discrepancies."""
    star = Star.open(spark, folder)
    return sales.compare_purchase_events_to_orders(star.stg_events, star.stg_orders)


def sales_calendar(
    spark: SparkSession, folder: Source, today: date = PINNED_TODAY
) -> DataFrame:
    """Compute sales for every calendar day, to compare weekdays, weekends and ISO weeks."""
    star = Star.open(spark, folder, today)
    return sales.compute_sales_by_calendar_day(star.sold_lines(), star.dim_date)


def sales_cube(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Write a cube of sales, profit and buyers over month, country, department and centre."""
    star = Star.open(spark, folder)
    lines = star.sold_lines(by_user=True, with_units=True)
    hot_product_ids = find_hot_keys(star.stg_order_items, "product_id")
    cube = sales.sales_cube(
        lines, star.user_attributes, star.dim_products, hot_product_ids
    )
    return get_output_table(spark, output, "sales_cube").replace(cube)


def products_bought_together(spark: SparkSession, folder: Source) -> DataFrame:
    """Find co-purchased product pairs and their lift.

    A pair must appear in at least two orders. Duplicate orders count once, as do multiple units
    of the same product within an order.
    """
    star = Star.open(spark, folder)
    return sales.find_co_purchased_products(star.stg_order_items, star.stg_orders)


def kpi_new_vs_repeat(spark: SparkSession, folder: Source) -> DataFrame:
    """Count customers' first orders and repeat orders per month.

    Duplicate orders count once, at their earliest creation time.
    """
    return customers.compute_new_vs_repeat(Star.open(spark, folder).order_headers)


def kpi_cohort_retention(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the share of each cohort that orders in each subsequent month.

    A customer's cohort is the month of their first order, so retention starts at 1.
    """
    return customers.compute_cohort_retention(Star.open(spark, folder).order_headers)


def kpi_ltv(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute lifetime order count, sales and gross profit per customer.

    Orders are counted by distinct id. Profit includes only lines with both a price and a cost.
    """
    star = Star.open(spark, folder)
    lines = star.sold_lines(by_user=True, with_units=True)
    return customers.compute_lifetime_value(star.order_headers, lines)


def kpi_rfm(spark: SparkSession, folder: Source) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5.

    Scores are quintiles across all customers, with 5 the most recent, frequent or valuable.
    Ties get the same score, so quintile sizes may be uneven.
    """
    order_sales = Star.open(spark, folder).order_sales
    return customers.with_rfm_scores(customers.compute_rfm(order_sales))


def kpi_purchase_by_channel(spark: SparkSession, folder: Source) -> DataFrame:
    """Aggregate orders, buyers and sales by the buyer's signup channel.

    Orders are counted by distinct id. Buyers without a known channel are grouped under (unknown),
    so sales with no matching account are still included.
    """
    star = Star.open(spark, folder)
    return customers.aggregate_purchases_by_channel(
        star.order_sales, star.user_attributes
    )


def kpi_user_type_mix(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute each fact table's share of rows from registered, inferred and unknown users."""
    star = Star.open(spark, folder)
    facts = {
        "fct_orders": star.order_headers,
        "fct_order_items": star.line_buyers(),
        "fct_pageviews": star.page_views,
        "fct_sessions": star.fct_sessions,
    }
    return customers.compute_user_type_mix(star.user_attributes, facts)


def user_month_summary(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Write each customer's monthly orders, sales, profit and cumulative sales."""
    summary = customers.user_month_summary(Star.open(spark, folder).fct_orders)
    return get_output_table(spark, output, "user_month_summary").replace(summary)


def customer_profile(spark: SparkSession, folder: Source) -> DataFrame:
    """Build a profile of order and session metrics for each user.

    Users without orders or sessions get zeros and null timestamps. The unknown user is excluded.
    """
    star = Star.open(spark, folder)
    # The order fact stores only the order date, so read the timestamp from staging.
    orders_with_totals = orders.with_line_totals(star.stg_orders, star.stg_order_items)
    return customers.customer_profile(
        star.user_attributes, orders_with_totals, star.fct_sessions
    )


def linked_accounts(spark: SparkSession, folder: Source) -> DataFrame:
    """Find groups of user ids that probably belong to one person or household.

    Users are linked transitively by a shared email or session. The group id is the lowest user id
    in the group.
    """
    star = Star.open(spark, folder)
    return customers.linked_accounts(star.raw("users"), star.stg_events)


def kpi_dead_stock(spark: SparkSession, folder: Source, count: int = 100) -> DataFrame:
    """Return the in-stock products with the fewest units sold.

    Ties are broken by unsold units, descending.
    """
    star = Star.open(spark, folder)
    return stock.find_dead_stock(star.fct_inventory_items, star.sold_lines(), count)


def kpi_stock_age(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute days in stock for sold and unsold units, per category."""
    star = Star.open(spark, folder)
    return stock.stock_age(star.fct_inventory_items, star.dim_products)


def kpi_unsold_units(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the count and cost of unsold units per distribution centre."""
    star = Star.open(spark, folder)
    return stock.compute_unsold_inventory(
        star.fct_inventory_items, star.dim_distribution_centers
    )


def kpi_inventory_turnover(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the ratio of cost of goods sold to cost of inventory on hand, per category."""
    star = Star.open(spark, folder)
    return stock.compute_inventory_turnover(star.fct_inventory_items, star.dim_products)


def inventory_month_end(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute month-end units on hand, inventory value and average age per distribution centre."""
    return stock.compute_month_end_inventory(
        Star.open(spark, folder).fct_inventory_items
    )


def product_performance(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute views, sales and remaining inventory for each catalogue product.

    Product ids in URIs are cast to integers, so /product/007 is a view of product 7.
    """
    star = Star.open(spark, folder)
    return stock.product_performance(
        star.dim_products, star.page_views, star.sold_lines(), star.fct_inventory_items
    )


def kpi_cancel_return_rate(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute monthly order cancellation and return rates."""
    return operations.compute_cancel_return_rate(Star.open(spark, folder).order_headers)


def kpi_delivery_lead_time(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute average calendar days from order to shipment and to delivery, per month."""
    return operations.compute_delivery_lead_time(Star.open(spark, folder).order_headers)


def kpi_center_efficiency(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the share of lines shipped and average shipping lead time per distribution centre."""
    star = Star.open(spark, folder)
    lines = star.sold_lines(with_units=True)
    return operations.compute_center_efficiency(lines, star.dim_distribution_centers)


def shipping_backlog(spark: SparkSession, folder: Source) -> DataFrame:
    """Count order lines awaiting shipment per distribution centre and day.

    A non-cancelled line is open from its creation date through the day before it ships.
    """
    star = Star.open(spark, folder)
    lines = star.staged_sold_lines(with_units=True)
    return operations.shipping_backlog(lines, star.stg_order_items)


def approx_lead_time_quantiles(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimate p50, p90 and p99 delivery lead time in hours, per distribution centre."""
    lines = Star.open(spark, folder).staged_sold_lines(with_units=True)
    return operations.estimate_lead_time_quantiles(lines)


def kpi_active_users(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute exact counts of logged-in users per day, ISO week and month."""
    return traffic.active_users(Star.open(spark, folder).stg_events)


def rolling_active_users(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute rolling 1-, 7- and 30-day active users and stickiness for each date.

    Stickiness is the ratio of daily to 30-day active users (DAU/MAU). Dates without events are
    included.
    """
    return traffic.rolling_active_users(Star.open(spark, folder).stg_events)


def approx_active_users(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Write daily user sketches and estimate weekly and monthly active users from them alone.

    Estimates are per traffic source, with a standard error below 1%.
    """
    sketches = traffic.build_daily_user_sketches(Star.open(spark, folder).stg_events)
    stored_sketches = get_output_table(spark, output, "daily_user_sketches").replace(
        sketches
    )
    return traffic.estimate_active_users(stored_sketches)


def kpi_sessions_cvr(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute daily sessions and conversion rate, reporting logged-out sessions separately.

    A session converts if it has a purchase event, even if the purchase is later cancelled.
    """
    return traffic.compute_session_cvr(Star.open(spark, folder).fct_sessions)


def kpi_bounce_rate(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the share of sessions with exactly one page view, per traffic source."""
    return traffic.compute_bounce_rate(Star.open(spark, folder).fct_sessions)


def kpi_funnel_dropoff(spark: SparkSession, folder: Source) -> DataFrame:
    """Count sessions that reach and drop off at each of the five purchase funnel steps.

    A session drops off at a step if it never reaches the immediately following one. Steps can be
    skipped, so a later step may have more sessions than an earlier one.
    """
    return traffic.compute_funnel_dropoff(Star.open(spark, folder).funnel_hits)


def funnel_step_times(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute median and tail times in seconds from session start to each funnel step."""
    return traffic.funnel_step_times(Star.open(spark, folder).fct_purchase_funnels)


def kpi_product_view_ranking(
    spark: SparkSession, folder: Source, count: int = 100
) -> DataFrame:
    """Return the most viewed product ids, exactly as they appear in the URI."""
    return traffic.rank_products_by_views(Star.open(spark, folder).page_views, count)


def kpi_landing_exit_pages(spark: SparkSession, folder: Source) -> DataFrame:
    """Count views, landings and exits per page."""
    return traffic.count_landings_and_exits(Star.open(spark, folder).fct_pageviews)


def department_page_views(spark: SparkSession, folder: Source) -> DataFrame:
    """Count views, sessions and users for each department, category and brand page."""
    return traffic.department_page_views(Star.open(spark, folder).page_views)


def approx_frequent_pages(
    spark: SparkSession, folder: Source, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find pages that account for at least `share` of all page views, with approximate counts.

    The count error is less than `error` times total views. No page below `share - error` appears.
    """
    return traffic.find_frequent_pages(
        Star.open(spark, folder).page_views, share, error
    )


def purchase_attribution(spark: SparkSession, folder: Source) -> DataFrame:
    """Attribute monthly purchases to traffic sources with first-touch, last-touch and linear models.

    All of a user's sessions since their previous purchase are eligible, with no lookback limit.
    """
    return attribution.purchase_attribution(Star.open(spark, folder).fct_sessions)


def page_purchase_chance(
    spark: SparkSession, folder: Source, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the probability that a navigation path from each page ends in a purchase.

    Paths follow the page transitions observed within sessions. Each probability is within
    `tolerance` of the exact solution.
    """
    return traffic.compute_page_purchase_probability(
        Star.open(spark, folder).stg_events, tolerance
    )


def bi_adhoc_query(
    spark: SparkSession, folder: Source, request: adhoc.Request = EXAMPLE_REQUEST
) -> DataFrame:
    """Run an ad hoc query with the requested measures, dimensions and filters.

    See `shopmart.reports.adhoc` for the supported fields.
    """
    return adhoc.run_query(Star.open(spark, folder), request)
