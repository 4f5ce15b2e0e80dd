select
    strftime(created_at, '%Y-%m') as year_month,
    count(*) as order_count,
    ifnull(sum(order_total_sale), 0) as total_sale,
    total_sale / order_count as aov
from stg_orders
left join int_orders_aggregated using (order_id)
group by year_month
