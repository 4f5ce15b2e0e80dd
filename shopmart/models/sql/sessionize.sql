with moments as (
    select
        user_id,
        created_at,
        lag(created_at) over (partition by user_id order by created_at) as previous
    from (select distinct user_id, created_at from raw_events where user_id is not null)
),
starts as (
    select
        user_id,
        row_number() over (partition by user_id order by created_at) as session_no,
        created_at as session_started_at
    from moments
    where previous is null or created_at > previous + interval 30 minute
)
select id as event_id, starts.user_id, created_at, session_no, session_started_at
from raw_events as event
asof join starts on event.user_id = starts.user_id and created_at >= session_started_at
