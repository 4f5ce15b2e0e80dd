-- Appended events only count if they are later than every exported event that has a user.
with exported as (
    select user_id, created_at from raw_events where user_id is not null
),
seen as (
    select user_id, min(created_at) as first_seen_at, max(created_at) as last_seen_at
    from (
        select * from exported
        union all
        select user_id, created_at
        from append_events
        where user_id is not null
            and created_at > (select ifnull(max(created_at), timestamp '1900-01-01') from exported)
    )
    group by user_id
)
select user_id, ifnull(user_type, 'inferred') as user_type, first_seen_at, last_seen_at
from dim_users
full join seen using (user_id)
