select * exclude (batch_no) from raw_orders where order_id is not null
