select
    order_id,
    coalesce(sum(sale_price), 0) as order_total_sale,
    coalesce(sum(inventory_item_cost), 0) as order_total_cost
from int_order_items_with_cost
group by order_id
