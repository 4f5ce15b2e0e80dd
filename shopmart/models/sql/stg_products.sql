select * exclude (name) rename (id as product_id, cost as product_cost) from raw_products
