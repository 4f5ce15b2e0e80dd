select
    fact,
    user_type,
    count(*) as row_count,
    count(*) / sum(count(*)) over (partition by fact) as share
from (
    select 'fct_orders' as fact, user_id from fct_orders
    union all select 'fct_order_items', user_id from fct_order_items
    union all select 'fct_pageviews', user_id from fct_pageviews
    union all select 'fct_sessions', user_id from fct_sessions
)
join dim_users using (user_id)
group by fact, user_type
