with required(model, column_names) as (values
    ('stg_users', ['user_id', 'email']),
    ('stg_products', ['product_id', 'product_cost', 'retail_price', 'department', 'sku',
        'distribution_center_id']),
    ('stg_orders', ['order_id', 'user_id', 'num_of_item', 'status']),
    ('stg_distribution_centers', ['product_distribution_center_id',
        'product_distribution_center_name']),
    ('stg_events', ['event_id', 'session_id', 'sequence_number', 'created_at']),
    ('stg_order_items', ['order_item_id', 'order_id', 'product_id', 'inventory_item_id',
        'created_at', 'sale_price']),
    ('stg_inventory_items', ['inventory_item_id', 'product_id', 'created_at', 'inventory_item_cost',
        'product_retail_price', 'product_department', 'product_category', 'product_sku',
        'product_distribution_center_id']),
    ('int_events_uri_parsed', ['event_id', 'session_id', 'user_id', 'created_at', 'sequence_number',
        'event_type']),
    ('int_users_inferred_in_events', ['user_id', 'first_seen_at', 'last_seen_at']),
    ('int_users_inferred_in_orders', ['user_id', 'first_seen_at', 'last_seen_at'])
)
select model, column_name, count(cell.model) - count(cell.value) as failures
from (select model, unnest(column_names) as column_name from required)
left join model_cells as cell using (model, column_name)
group by all
