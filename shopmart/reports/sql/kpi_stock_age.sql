select
    category,
    is_sold,
    count(*) as units,
    avg(days_in_stock) as avg_days_in_stock,
    max(days_in_stock) as max_days_in_stock
from fct_inventory_items
left join dim_products using (product_id)
group by all
