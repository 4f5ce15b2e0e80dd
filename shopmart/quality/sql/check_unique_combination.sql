select *, count(*) as row_count
from (
    select 'fct_sessions', 'session_id,user_id', session_id, user_id from fct_sessions
    union all
    select 'fct_purchase_funnels', 'session_id,step_no', session_id, step_no
    from fct_purchase_funnels
) as grains(model, column_names, session_id, other_value)
group by all
having count(*) > 1
