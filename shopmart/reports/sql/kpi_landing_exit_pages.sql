select
    uri,
    count(*) as views,
    count(*) filter (is_landing) as landings,
    count(*) filter (is_exit) as exits,
    avg(is_exit::int) as exit_rate
from fct_pageviews
group by uri
