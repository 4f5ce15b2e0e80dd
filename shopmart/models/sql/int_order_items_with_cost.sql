select
    line.* exclude (inventory_item_id),
    unit.id as inventory_item_id,
    unit.product_distribution_center_id,
    unit.cost as inventory_item_cost,
    line.sale_price - unit.cost as gross_profit
from stg_order_items as line
left join raw_inventory_items as unit on unit.id = line.inventory_item_id
