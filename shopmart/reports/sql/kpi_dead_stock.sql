with stocked as (
    select
        product_id,
        (select count(*) from sold_lines as line where line.product_id = unit.product_id)
            as units_sold,
        count(*) as unsold_units,
        ifnull(sum(cost), 0) as unsold_value
    from raw_inventory_items as unit
    where sold_at is null
    group by product_id
)
select row_number() over (order by units_sold, unsold_units desc, product_id)::int as rank, *
from stocked
qualify rank <= 100
