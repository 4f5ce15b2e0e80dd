select unnest(models) as model, column_name, dimension, dimension_key
from (values
    ('dim_users', 'user_id', 'user_id',
        ['fct_orders', 'fct_order_items', 'fct_sessions', 'fct_purchase_funnels', 'fct_pageviews']),
    ('dim_products', 'product_id', 'product_id', ['fct_order_items', 'fct_inventory_items']),
    ('dim_distribution_centers', 'product_distribution_center_id', 'distribution_center_id',
        ['dim_products']),
    ('dim_distribution_centers', 'product_distribution_center_id', 'product_distribution_center_id',
        ['fct_order_items', 'fct_inventory_items']),
    ('dim_date', 'date_key', 'created_date_key',
        ['fct_orders', 'fct_order_items', 'fct_inventory_items', 'fct_pageviews']),
    ('dim_date', 'date_key', 'shipped_date_key', ['fct_order_items']),
    ('dim_date', 'date_key', 'delivered_date_key', ['fct_order_items']),
    ('dim_date', 'date_key', 'sold_date_key', ['fct_inventory_items']),
    ('dim_date', 'date_key', 'started_date_key', ['fct_sessions']),
    ('dim_date', 'date_key', 'reached_date_key', ['fct_purchase_funnels'])
) as checked(dimension, dimension_key, column_name, models)
