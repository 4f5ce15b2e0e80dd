select
    id as product_id, department, category, brand, sku, retail_price, cost as product_cost,
    distribution_center_id
from raw_products
