import pytest

from shopmart.models.star import Star
from shopmart.reports import adhoc, jobs
from shopmart.sql_definitions import compile_definition
from tests.support import assert_rows_equal, sql


def run_adhoc_query(spark, folder, *request_args):
    return jobs.bi_adhoc_query(spark, folder, adhoc.Request(*request_args)).collect()


def test_single_fact_measures_match_predefined_report(spark, messy):
    result = run_adhoc_query(spark, messy, ["units_sold", "gmv"], ["year_month"])
    assert_rows_equal(
        result, sql(messy, compile_definition("kpi_gmv_by_month")).fetchall()
    )


def test_facts_are_joined_only_on_conformed_dimensions(spark, messy, either_size):
    def build_country_query(fact, measures):
        return f"""
            select country, {measures}
            from ({compile_definition(fact)}) join ({compile_definition("dim_users")}) using (user_id)
            group by country
        """

    order_measures = "count(*) as orders, count(distinct user_id) as buyers"
    session_measures = (
        "count(*) as sessions, count(distinct nullif(user_id, -1)) as visitors"
    )
    expected_sql = f"""
        select coalesce(sales.country, web.country), orders, buyers, sessions, visitors
        from ({build_country_query("fct_orders", order_measures)}) as sales
        full join ({build_country_query("fct_sessions", session_measures)}) as web
            on sales.country is not distinct from web.country
    """
    result = run_adhoc_query(
        spark, messy, ["orders", "buyers", "sessions", "visitors"], ["country"]
    )
    assert_rows_equal(result, sql(messy, expected_sql).fetchall())


def test_filters_accept_values_lists_nulls_and_ranges(spark, messy):
    filters = {
        "center": "North",
        "category": ["Hats", None],
        "date": {"from": "2024-02-29", "to": "2024-06-30"},
    }
    expected_sql = f"""
        select count(*), sum(gross_profit)
        from ({compile_definition("sold_lines")}) left join raw_products on id = product_id
        where product_distribution_center_id = 1 and ifnull(category = 'Hats', true)
            and created_at::date between '2024-02-29' and '2024-06-30'
    """
    result = run_adhoc_query(spark, messy, ["units_sold", "gross_profit"], [], filters)
    assert_rows_equal(result, sql(messy, expected_sql).fetchall())


def test_every_measure_can_be_grouped_by_every_attribute_of_its_fact(spark, messy):
    star = Star.open(spark, messy)
    for fact in adhoc.FACTS.values():
        dimension_attributes = [
            name for dimension in fact.keys for name in adhoc.ATTRIBUTES[dimension]
        ]
        request = adhoc.Request(
            list(fact.measures), [*dimension_attributes, *fact.attributes]
        )
        assert not adhoc.run_query(star, request).isEmpty()


def test_example_request_has_one_row_per_month_and_country(spark, messy):
    group_keys = [
        (row.year_month, row.country)
        for row in jobs.bi_adhoc_query(spark, messy).collect()
    ]
    assert len(group_keys) == len(set(group_keys)) > 0


@pytest.mark.parametrize(
    ("request_parts", "complaint"),
    [
        ([["profit"]], "ask for measures among"),
        ([[]], "ask for measures among"),
        ([["gmv"], ["browser_name"]], "which has no"),
        ([["orders", "sessions"], [], {"status": "Complete"}], "which has no"),
        ([["gmv"], [], {"year": {"after": 2020}}], "bounds"),
    ],
)
def test_rejects_invalid_requests(spark, messy, request_parts, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_adhoc_query(spark, messy, *request_parts)
