select
    date,
    ifnull(purchases, 0) as purchase_events,
    ifnull(orders, 0) as order_count,
    purchase_events - order_count as difference
from (
    select created_at::date as date, count(*) as purchases
    from raw_events where event_type = 'purchase' group by all
)
full join (select created_at::date as date, count(*) as orders from stg_orders group by all)
    using (date)
