-- Every line once for each row of its order.
select line.*, header.user_id
from int_order_items_with_cost as line
join stg_orders as header using (order_id)
