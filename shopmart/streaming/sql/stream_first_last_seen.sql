select user_id, min(created_at) as first_seen_at, max(created_at) as last_seen_at
from raw_events
where user_id is not null
group by user_id
