select 'fct_orders' as model, 'cancelled_flag' as rule, count(*) as failures
from fct_orders where is_cancelled <> (status = 'Cancelled')
union all
select 'fct_orders', 'returned_flag', count(*)
from fct_orders where is_returned <> (status = 'Returned')
union all
select 'fct_orders', 'has_items', count(*)
from fct_orders where num_of_item < 1
union all
select 'fct_order_items', 'line_profit', count(*)
from fct_order_items where gross_profit <> sale_price - inventory_item_cost
union all
select 'fct_inventory_items', 'stock_age', count(*)
from fct_inventory_items where days_in_stock < 0
union all
select 'fct_purchase_funnels', 'last_step', count(*)
from fct_purchase_funnels where step_no = 5 and dropped_here
union all
select 'fct_purchase_funnels', 'step_numbers', count(*)
from fct_purchase_funnels
where step_name is distinct from ['home', 'department', 'product', 'cart', 'purchase'][step_no]
