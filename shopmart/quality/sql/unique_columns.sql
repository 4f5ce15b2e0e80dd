select unnest(models) as model, column_name
from (values
    ('user_id', ['stg_users', 'int_users_inferred_in_events', 'int_users_inferred_in_orders',
        'dim_users']),
    ('email', ['stg_users']),
    ('product_id', ['stg_products', 'dim_products']),
    ('order_id', ['stg_orders', 'fct_orders']),
    ('product_distribution_center_id', ['stg_distribution_centers', 'dim_distribution_centers']),
    ('event_id', ['stg_events', 'int_events_uri_parsed', 'fct_pageviews']),
    ('order_item_id', ['stg_order_items', 'fct_order_items']),
    ('inventory_item_id', ['stg_inventory_items', 'fct_inventory_items']),
    ('date_key', ['dim_date']),
    ('session_id', ['fct_sessions'])
) as checked(column_name, models)
