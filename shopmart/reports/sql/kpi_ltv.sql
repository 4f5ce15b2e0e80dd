select
    user_id,
    count(distinct order_id) as order_count,
    ifnull(sum(sale_price), 0) as total_sale,
    ifnull(sum(gross_profit), 0) as gross_profit
from fct_order_items
group by user_id
