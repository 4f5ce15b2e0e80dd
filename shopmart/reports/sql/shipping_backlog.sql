with open_days as (
    select
        unnest(range(
            created_at::date,
            least(shipped_at::date, (select max(created_at)::date + 1 from raw_order_items)),
            interval 1 day
        ))::date as date,
        product_distribution_center_id
    from sold_lines
    where status is distinct from 'Cancelled'
)
select *, count(*) as open_lines from open_days group by all
