-- Every value of every model as text, so that one statement can check many columns.
with model_rows as (
    select 'stg_users' as model, to_json(m) as cells from stg_users as m
    union all select 'stg_products', to_json(m) from stg_products as m
    union all select 'stg_orders', to_json(m) from stg_orders as m
    union all select 'stg_order_items', to_json(m) from stg_order_items as m
    union all select 'stg_inventory_items', to_json(m) from stg_inventory_items as m
    union all select 'stg_distribution_centers', to_json(m) from stg_distribution_centers as m
    union all select 'stg_events', to_json(m) from stg_events as m
    union all select 'int_events_uri_parsed', to_json(m) from int_events_uri_parsed as m
    union all select model, to_json(m) from users_seen as m
    union all select 'dim_date', to_json(m) from dim_date as m
    union all select 'dim_distribution_centers', to_json(m) from dim_distribution_centers as m
    union all select 'dim_products', to_json(m) from dim_products as m
    union all select 'dim_users', to_json(m) from dim_users as m
    union all select 'fct_orders', to_json(m) from fct_orders as m
    union all select 'fct_order_items', to_json(m) from fct_order_items as m
    union all select 'fct_inventory_items', to_json(m) from fct_inventory_items as m
    union all select 'fct_pageviews', to_json(m) from fct_pageviews as m
    union all select 'fct_sessions', to_json(m) from fct_sessions as m
    union all select 'fct_purchase_funnels', to_json(m) from fct_purchase_funnels as m
)
select model, unnest(json_keys(cells)) as column_name, unnest(cells ->> '$.*') as value
from model_rows
