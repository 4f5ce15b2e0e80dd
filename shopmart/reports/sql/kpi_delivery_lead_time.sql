select
    strftime(created_at, '%Y-%m') as year_month,
    count(shipped_at) as shipped_orders,
    count(delivered_at) as delivered_orders,
    avg(shipped_at::date - created_at::date) as avg_ship_lead_days,
    avg(delivered_at::date - created_at::date) as avg_deliver_lead_days
from stg_orders
group by all
