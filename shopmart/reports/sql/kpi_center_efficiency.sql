select
    product_distribution_center_id,
    product_distribution_center_name,
    count(*) as line_count,
    count(shipped_at) as shipped_lines,
    count(shipped_at) / count(*) as shipped_share,
    avg(shipped_at::date - created_at::date) as avg_ship_lead_days
from sold_lines
left join dim_distribution_centers using (product_distribution_center_id)
group by all
