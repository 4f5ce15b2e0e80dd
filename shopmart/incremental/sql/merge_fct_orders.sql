select distinct on (order_id)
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
from raw_orders
left join int_orders_aggregated as totals using (order_id)
where order_id is not null
order by
    order_id, batch_no desc, user_id desc, status desc nulls last, gender desc nulls last,
    created_at desc, shipped_at desc nulls last, delivered_at desc nulls last,
    returned_at desc nulls last, num_of_item desc nulls last
