select
    viewed_department_gender,
    viewed_category,
    viewed_brand,
    count(*) as views,
    count(distinct session_id) as sessions,
    count(distinct user_id) filter (user_id <> -1) as users
from fct_pageviews
where viewed_brand <> ''
group by all
