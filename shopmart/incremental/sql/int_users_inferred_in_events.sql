select user_id, min(created_at) as first_seen_at, max(created_at) as last_seen_at
from marked_activity
where source = 'events' and not is_late
group by user_id
