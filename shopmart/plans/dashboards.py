"""The five dashboards and the report tables behind them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopmart.models.star import Source, Star
from shopmart.operators.combine import union_all
from shopmart.reports import jobs as reports
from shopmart.session import map_concurrently
from shopmart.sources.table import Table

Report = Callable[[SparkSession, Source], DataFrame]

DASHBOARDS: dict[str, list[Report]] = {
    "sales": [
        reports.kpi_gmv_by_month,
        reports.kpi_aov_by_month,
        reports.kpi_profit_by_hierarchy,
        reports.kpi_discount_rate,
        reports.kpi_sales_by_center,
    ],
    "customers": [
        reports.kpi_new_vs_repeat,
        reports.kpi_cohort_retention,
        reports.kpi_ltv,
        reports.kpi_rfm,
        reports.kpi_purchase_by_channel,
        reports.kpi_user_type_mix,
    ],
    "stock": [
        reports.kpi_top_products,
        reports.kpi_dead_stock,
        reports.kpi_stock_age,
        reports.kpi_unsold_units,
        reports.kpi_inventory_turnover,
    ],
    "operations": [
        reports.kpi_cancel_return_rate,
        reports.kpi_delivery_lead_time,
        reports.kpi_center_efficiency,
    ],
    "web": [
        reports.kpi_active_users,
        reports.kpi_sessions_cvr,
        reports.kpi_funnel_dropoff,
        reports.kpi_product_view_ranking,
        reports.kpi_bounce_rate,
        reports.kpi_landing_exit_pages,
        reports.kpi_purchase_vs_orders,
    ],
}


def refresh(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Replace the table `<output>/<dashboard>/<kpi>` of every report, and list their sizes.

    The marts are opened once, so their files are listed once and all reports see one state.
    """
    star = Star.from_warehouse(spark, warehouse)
    star.create_views()

    def write(panel: tuple[str, Report]) -> DataFrame:
        dashboard, report = panel
        table = Table(spark, f"{output}/{dashboard}/{report.__name__}")
        return table.replace(report(spark, star)).selectExpr(
            f"'{dashboard}' as dashboard",
            f"'{report.__name__}' as kpi",
            "count(*) as row_count",
        )

    panels = [(name, report) for name, shown in DASHBOARDS.items() for report in shown]
    return union_all(map_concurrently(spark, write, panels))
