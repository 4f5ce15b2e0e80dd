with browsing as (
    select
        user_id,
        count(distinct session_id) as sessions,
        count(*) filter (event_type in ('home', 'department', 'product')) as page_views,
        max(created_at) as last_seen_at
    from raw_events
    group by user_id
)
select
    user_id,
    user_type,
    ifnull(order_count, 0) as order_count,
    ifnull(total_sale, 0) as total_sale,
    last_order_at,
    ifnull(sessions, 0) as sessions,
    ifnull(page_views, 0) as page_views,
    last_seen_at
from dim_users
left join kpi_ltv using (user_id)
left join (select user_id, max(created_at) as last_order_at from stg_orders group by all)
    using (user_id)
left join browsing using (user_id)
where user_type <> 'unknown'
