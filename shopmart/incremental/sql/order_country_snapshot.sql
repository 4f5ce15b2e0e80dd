select
    line.id as order_item_id,
    order_id,
    user_id,
    (
        select country from account_states as state
        where state.id = user_id and state.batch_no <= line.batch_no
        order by state.batch_no desc limit 1
    ) as user_country_at_purchase,
    (
        select country from account_states as state
        where state.id = user_id
        order by state.batch_no desc limit 1
    ) as current_country
from raw_order_items as line
join raw_orders using (order_id)
