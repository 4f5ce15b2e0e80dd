select
    step_no,
    step_name,
    count(distinct session_id) as reached_sessions,
    count(distinct session_id) filter (dropped_here) as dropped_sessions,
    dropped_sessions / reached_sessions as drop_rate
from fct_purchase_funnels
group by step_no, step_name
