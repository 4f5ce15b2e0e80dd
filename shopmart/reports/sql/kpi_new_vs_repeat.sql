with placed as (
    select
        min(created_at) as placed_at,
        row_number() over (partition by user_id order by placed_at, order_id) = 1 as is_new
    from stg_orders
    group by user_id, order_id
)
select
    strftime(placed_at, '%Y-%m') as year_month,
    count(*) filter (is_new) as new_orders,
    count(*) filter (not is_new) as repeat_orders,
    repeat_orders / count(*) as repeat_share
from placed
group by year_month
