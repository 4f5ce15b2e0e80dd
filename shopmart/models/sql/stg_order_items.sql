select * exclude (batch_no) rename (id as order_item_id) from raw_order_items
