select grain, period, count(distinct user_id) as active_users
from (
    select
        unnest(['day', 'week', 'month']) as grain,
        unnest([
            strftime(created_at, '%Y-%m-%d'),
            strftime(created_at, '%G-W%V'),
            strftime(created_at, '%Y-%m')
        ]) as period,
        user_id
    from raw_events
)
group by all
