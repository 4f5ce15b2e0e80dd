select
    traffic_source,
    count(*) as sessions,
    count(*) filter (page_view_count = 1) as bounces,
    bounces / sessions as bounce_rate
from fct_sessions
group by traffic_source
