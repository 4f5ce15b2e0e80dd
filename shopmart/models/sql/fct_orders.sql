select
    order_id,
    user_id,
    strftime(created_at, '%Y%m%d')::int as created_date_key,
    status,
    num_of_item,
    ifnull(totals.order_total_sale, 0) as order_total_sale,
    ifnull(totals.order_total_cost, 0) as order_total_cost,
    ifnull(totals.order_total_sale - totals.order_total_cost, 0) as order_gross_profit,
    shipped_at::date - created_at::date as ship_lead_days,
    delivered_at::date - created_at::date as deliver_lead_days,
    status = 'Cancelled' as is_cancelled,
    status = 'Returned' as is_returned
from stg_orders
left join int_orders_aggregated as totals using (order_id)
