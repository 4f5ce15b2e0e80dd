select
    strftime(created_at, '%Y-%m') as year_month,
    count(*) as order_count,
    count(*) filter (status = 'Cancelled') as cancelled_orders,
    count(*) filter (status = 'Returned') as returned_orders,
    avg((status = 'Cancelled')::int) as cancel_rate,
    avg((status = 'Returned')::int) as return_rate
from stg_orders
group by all
