select
    step_no,
    step_name,
    count(*) as visits,
    quantile_disc(time_from_session_start_sec, 0.5) as median_sec,
    quantile_disc(time_from_session_start_sec, 0.9) as p90_sec
from fct_purchase_funnels
group by all
