select 'dim_date' as model, count(*) as row_count from dim_date
union all select 'dim_distribution_centers', count(*) from dim_distribution_centers
union all select 'dim_products', count(*) from dim_products
union all select 'dim_users', count(*) from dim_users
union all select 'fct_orders', count(*) from fct_orders
union all select 'fct_order_items', count(*) from fct_order_items
union all select 'fct_inventory_items', count(*) from fct_inventory_items
union all select 'fct_pageviews', count(*) from fct_pageviews
union all select 'fct_sessions', count(*) from fct_sessions
union all select 'fct_purchase_funnels', count(*) from fct_purchase_funnels
