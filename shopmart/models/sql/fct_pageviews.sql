select
    event_id, session_id, user_id,
    strftime(created_at, '%Y%m%d')::int as created_date_key,
    created_at, sequence_number, event_type, uri, columns('^viewed_'),
    sequence_number = 1 as is_landing,
    rank() over (partition by session_id order by sequence_number desc) = 1 as is_exit
from int_events_uri_parsed
where event_type in ('home', 'department', 'product')
