select *
from (values
    ('dim_users', 'user_type', ['registered', 'inferred', 'unknown']),
    ('fct_orders', 'status', ['Processing', 'Shipped', 'Complete', 'Cancelled', 'Returned']),
    ('fct_sessions', 'session_outcome',
        ['browse_only', 'cart_abandoned', 'purchased', 'cancelled']),
    ('fct_purchase_funnels', 'step_no', ['1', '2', '3', '4', '5']),
    ('fct_purchase_funnels', 'step_name', ['home', 'department', 'product', 'cart', 'purchase']),
    ('fct_pageviews', 'event_type', ['home', 'department', 'product'])
) as checked(model, column_name, allowed)
