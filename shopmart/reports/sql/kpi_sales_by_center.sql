select
    product_distribution_center_id,
    product_distribution_center_name,
    count(*) as line_count,
    ifnull(sum(sale_price), 0) as gmv,
    ifnull(sum(gross_profit), 0) as gross_profit
from sold_lines
left join dim_distribution_centers using (product_distribution_center_id)
group by all
