with counts as (
    select 'stg_users' as model, count(*) as row_count, count(columns(*)) from stg_users
    union all by name
    select 'stg_products' as model, count(*) as row_count, count(columns(*)) from stg_products
    union all by name
    select 'stg_orders' as model, count(*) as row_count, count(columns(*)) from stg_orders
    union all by name
    select 'stg_order_items' as model, count(*) as row_count, count(columns(*)) from stg_order_items
    union all by name
    select 'stg_inventory_items' as model, count(*) as row_count, count(columns(*))
    from stg_inventory_items
    union all by name
    select 'stg_distribution_centers' as model, count(*) as row_count, count(columns(*))
    from stg_distribution_centers
    union all by name
    select 'stg_events' as model, count(*) as row_count, count(columns(*)) from stg_events
)
select model, column_name, row_count, row_count - filled as null_count
from (unpivot counts on columns(* exclude (model, row_count)) into name column_name value filled)
