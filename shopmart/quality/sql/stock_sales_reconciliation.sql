with claims as (
    select
        inventory_item_id as claimed,
        count(*) as lines,
        count(distinct line.id) as distinct_lines,
        any_value(product_id) as line_product
    from raw_order_items as line
    join raw_orders using (order_id)
    group by inventory_item_id
)
select
    coalesce(id, claimed) as inventory_item_id,
    case
        when id is null then 'missing_unit'
        when distinct_lines > 1 then 'shared_unit'
        when lines > 1 then 'repeated_order'
        when sold_at is not null and lines is null then 'sold_without_line'
        when sold_at is null and lines = 1 then 'not_marked_sold'
        when product_id <> line_product then 'other_product'
    end as finding,
    ifnull(lines, 0) as line_count,
    ifnull(cost::double * lines, 0) as line_cost,
    if(sold_at is null, 0, ifnull(cost::double, 0)) as sold_cost,
    line_cost - sold_cost as cost_difference
from raw_inventory_items
full join claims on id = claimed
where finding is not null
