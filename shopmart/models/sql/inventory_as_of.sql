-- As of the end of 2024-06-30.
select
    id as inventory_item_id,
    product_id,
    product_distribution_center_id,
    strftime(created_at, '%Y%m%d')::int as created_date_key,
    cost as inventory_item_cost,
    if(sold_at < date '2024-07-01', strftime(sold_at, '%Y%m%d')::int, null) as sold_date_key,
    least(sold_at::date, date '2024-06-30') - created_at::date as days_in_stock,
    sold_date_key is not null as is_sold
from raw_inventory_items
where created_at < date '2024-07-01'
