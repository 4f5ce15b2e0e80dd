select id as product_distribution_center_id, name as product_distribution_center_name
from raw_distribution_centers
