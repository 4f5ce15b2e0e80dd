select
    category,
    ifnull(sum(inventory_item_cost) filter (is_sold), 0) as sold_cost,
    ifnull(sum(inventory_item_cost) filter (not is_sold), 0) as held_cost,
    sold_cost / nullif(held_cost, 0) as turnover
from fct_inventory_items
left join dim_products using (product_id)
group by category
