select
    product_distribution_center_id,
    product_distribution_center_name,
    count(*) as unsold_units,
    ifnull(sum(cost), 0) as unsold_value
from raw_inventory_items
left join dim_distribution_centers using (product_distribution_center_id)
where sold_at is null
group by all
