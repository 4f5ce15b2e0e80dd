select
    user_id,
    strftime(created_at, '%Y-%m') as year_month,
    count(*) as order_count,
    ifnull(sum(order_total_sale), 0) as total_sale,
    ifnull(sum(order_total_cost), 0) as total_cost,
    total_sale - total_cost as gross_profit,
    sum(total_sale) over (partition by user_id order by year_month) as cumulative_sale
from stg_orders
left join int_orders_aggregated using (order_id)
group by user_id, year_month
