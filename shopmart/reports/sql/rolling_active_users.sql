with days as (
    select
        unnest(generate_series(min(created_at)::date, max(created_at)::date, interval 1 day))::date
            as date
    from raw_events
),
active as (
    select distinct user_id, created_at::date as day from raw_events
)
select
    date,
    count(distinct user_id) filter (day = date) as dau,
    count(distinct user_id) filter (day > date - 7) as wau,
    count(distinct user_id) as mau,
    dau / nullif(mau, 0) as stickiness
from days
left join active on day between date - 29 and date
group by date
