select
    row_number() over (order by count(*) desc, viewed_product_id)::int as rank,
    viewed_product_id,
    count(*) as views,
    count(distinct session_id) as sessions
from fct_pageviews
where viewed_product_id <> ''
group by viewed_product_id
qualify rank <= 100
