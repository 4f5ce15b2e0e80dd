with members as (
    select
        user_id,
        date_trunc('month', min(created_at)) as cohort,
        count(*) over (partition by cohort) as cohort_size
    from stg_orders
    group by user_id
)
select
    strftime(cohort, '%Y-%m') as cohort_month,
    date_diff('month', cohort, created_at)::int as months_since,
    count(distinct user_id) as buyers,
    cohort_size,
    buyers / cohort_size as retention
from stg_orders
join members using (user_id)
group by cohort_month, months_since, cohort_size
