with required(model, column_names) as (values
    ('dim_users', ['user_id', 'user_type']),
    ('dim_products', ['product_id', 'distribution_center_id']),
    ('dim_distribution_centers', ['product_distribution_center_id',
        'product_distribution_center_name']),
    ('dim_date', ['date_key']),
    ('fct_orders', ['order_id', 'user_id', 'created_date_key', 'num_of_item', 'status',
        'is_cancelled', 'is_returned']),
    ('fct_order_items', ['order_item_id', 'order_id', 'user_id', 'product_id', 'inventory_item_id',
        'product_distribution_center_id', 'created_date_key', 'sale_price', 'inventory_item_cost',
        'gross_profit']),
    ('fct_sessions', ['session_id', 'user_id', 'started_at', 'ended_at', 'started_date_key',
        'session_duration_sec', 'event_count', 'page_view_count', 'has_product', 'has_cart',
        'has_purchase', 'has_cancel', 'session_outcome']),
    ('fct_inventory_items', ['inventory_item_id', 'product_id', 'product_distribution_center_id',
        'created_date_key', 'inventory_item_cost', 'days_in_stock', 'is_sold']),
    ('fct_purchase_funnels', ['session_id', 'step_no', 'step_name', 'user_id', 'reached_at',
        'reached_date_key', 'time_from_session_start_sec', 'dropped_here']),
    ('fct_pageviews', ['event_id', 'session_id', 'user_id', 'created_at', 'created_date_key',
        'sequence_number', 'event_type', 'is_landing', 'is_exit'])
)
select model, column_name, count(cell.model) - count(cell.value) as failures
from (select model, unnest(column_names) as column_name from required)
left join model_cells as cell using (model, column_name)
group by all
