with hits as (
    select
        session_id,
        list_position(['home', 'department', 'product', 'cart', 'purchase'], event_type) as step_no,
        ifnull(user_id, -1) as user_id,
        event_type,
        created_at,
        floor(epoch(created_at))::bigint as seconds
    from raw_events
    where step_no > 0
    qualify row_number() over (partition by session_id, user_id, step_no order by created_at) = 1
)
select
    session_id,
    step_no,
    user_id,
    strftime(created_at, '%Y%m%d')::int as reached_date_key,
    event_type as step_name,
    created_at as reached_at,
    seconds - min(seconds) over whole_session as time_from_session_start_sec,
    step_no < 5 and not list_contains(list(step_no) over whole_session, step_no + 1) as dropped_here
from hits
window whole_session as (partition by session_id)
