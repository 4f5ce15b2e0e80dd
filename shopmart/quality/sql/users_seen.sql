-- The two tables of seen users after a full build.
select 'int_users_inferred_in_events' as model, * from stream_first_last_seen
union all
select 'int_users_inferred_in_orders', user_id, min(created_at), max(created_at)
from stg_orders
group by user_id
