select
    id as inventory_item_id,
    product_id,
    product_distribution_center_id,
    strftime(created_at, '%Y%m%d')::int as created_date_key,
    cost as inventory_item_cost,
    strftime(sold_at, '%Y%m%d')::int as sold_date_key,
    ifnull(sold_at, max(greatest(created_at, sold_at)) over ())::date - created_at::date
        as days_in_stock,
    sold_at is not null as is_sold
from raw_inventory_items
