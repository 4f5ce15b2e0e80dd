select
    started_at::date as date,
    user_id <> -1 as logged_in,
    count(*) as sessions,
    count(*) filter (has_purchase) as purchase_sessions,
    avg(has_purchase::int) as cvr
from fct_sessions
group by all
