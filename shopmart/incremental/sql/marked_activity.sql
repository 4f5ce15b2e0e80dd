-- Every row with a user, with the latest time of its source's earlier deliveries.
with activity as (
    select 'events' as source, batch_no, user_id, created_at
    from raw_events where user_id is not null
    union all
    select 'orders', batch_no, user_id, created_at from raw_orders where order_id is not null
)
select *, ifnull(created_at <= mark, false) as is_late
from activity, lateral (
    select max(earlier.created_at) as mark
    from activity as earlier
    where earlier.source = activity.source and earlier.batch_no < activity.batch_no
)
