select
    grouping(year_month, country, department, product_distribution_center_id)::int as rolled_up,
    year_month,
    country,
    department,
    product_distribution_center_id,
    count(*) as line_count,
    count(distinct user_id) as buyers,
    ifnull(sum(sale_price), 0) as gmv,
    ifnull(sum(gross_profit), 0) as gross_profit
from (select *, strftime(created_at, '%Y-%m') as year_month from sold_lines)
left join stg_users using (user_id)
left join dim_products using (product_id)
group by cube (year_month, country, department, product_distribution_center_id)
having line_count > 0
