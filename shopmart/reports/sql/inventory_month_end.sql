with days as (
    select
        unnest(generate_series(
            min(created_at)::date, max(greatest(created_at, sold_at))::date, interval 1 day
        ))::date as month_end
    from raw_inventory_items
)
select
    month_end,
    product_distribution_center_id,
    count(*) as units,
    ifnull(sum(cost), 0) as stock_value,
    avg(month_end - created_at::date) as avg_days_in_stock
from days
join raw_inventory_items
    on created_at::date <= month_end and (sold_at is null or sold_at::date > month_end)
where month_end = last_day(month_end)
group by all
