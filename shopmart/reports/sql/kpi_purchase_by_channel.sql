select
    ifnull(traffic_source, '(unknown)') as traffic_source,
    count(distinct order_id) as order_count,
    count(distinct user_id) as buyers,
    ifnull(sum(sale_price), 0) as gmv
from fct_order_items
join dim_users using (user_id)
group by all
