select * rename (id as inventory_item_id, cost as inventory_item_cost) from raw_inventory_items
