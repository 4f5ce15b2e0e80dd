select
    session_id,
    coalesce(user_id, -1) as user_id,
    min(created_at) as started_at,
    min(created_at) filter (event_type = 'cart') as first_cart_at,
    min(created_at) filter (event_type = 'purchase') as first_purchase_at,
    min(created_at) filter (event_type = 'cancel') as first_cancel_at
from raw_events
group by all
