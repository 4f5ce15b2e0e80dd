with customers as (
    select
        user_id,
        max(last_day) over () - last_day as recency_days,
        order_count as frequency,
        round(total_sale, 2) as monetary
    from kpi_ltv
    join (select user_id, max(created_at)::date as last_day from stg_orders group by all)
        using (user_id)
)
select
    *,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as r_score,
    (1 + 5 * (rank() over (order by frequency) - 1) // count(*) over ())::int as f_score,
    (1 + 5 * (rank() over (order by monetary) - 1) // count(*) over ())::int as m_score
from customers
