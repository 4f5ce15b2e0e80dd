select
    order_item_id, order_id, user_id, product_id, inventory_item_id, product_distribution_center_id,
    strftime(created_at, '%Y%m%d')::int as created_date_key,
    sale_price,
    inventory_item_cost,
    strftime(shipped_at, '%Y%m%d')::int as shipped_date_key,
    strftime(delivered_at, '%Y%m%d')::int as delivered_date_key,
    gross_profit,
    shipped_at::date - created_at::date as ship_lead_days,
    delivered_at::date - created_at::date as deliver_lead_days
from sold_lines
union all by name
select order_id, user_id from stg_orders anti join raw_order_items using (order_id)
