select
    user_id, session_started_at as started_at, max(created_at) as ended_at, count(*) as event_count
from sessionize
group by all
