-- A session belongs to the journey of the user's next purchasing session, which may be itself.
with led as (
    select
        *,
        min(if(has_purchase, {'time': started_at, 'id': session_id}, null)) over (
            partition by user_id, if(user_id = -1, session_id, null)
            order by started_at desc, session_id desc
        ) as goal
    from fct_sessions
),
placed as (
    select
        *,
        row_number() over (partition by user_id, goal order by started_at, session_id) as place,
        count(*) over (partition by user_id, goal) as visits
    from led
    where goal is not null
)
select
    strftime(goal['time'], '%Y-%m') as year_month,
    traffic_source,
    count(*) filter (place = 1) as first_touch,
    count(*) filter (place = visits) as last_touch,
    sum(1 / visits) as equal_share
from placed
group by all
