-- Every row of an order meets every line that the line fact has for it.
select order_id, num_of_item as num_of_item_in_orders, ifnull(sum(lines), 0)::bigint as actual_items
from stg_orders
left join (select order_id, count(*) as lines from sold_lines group by all) using (order_id)
group by order_id, num_of_item
having actual_items <> num_of_item
