with recursive members as (
    select id as user_id, 'email ' || email as token from raw_users
    union
    select user_id, 'session ' || session_id from raw_events where user_id is not null
),
links as (
    select distinct a.user_id, b.user_id as other from members as a join members as b using (token)
),
reachable as (
    select distinct user_id as origin, user_id from members
    union
    select origin, other from reachable join links using (user_id)
)
select origin as user_id, min(user_id) as group_id, count(*) as group_size
from reachable
group by origin
