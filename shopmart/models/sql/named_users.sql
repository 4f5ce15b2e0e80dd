-- Every user that an event or an order names.
select user_id from raw_events where user_id is not null
union
select user_id from stg_orders
