select
    created_at::date as date,
    product_distribution_center_id,
    count(*) as line_count,
    ifnull(sum(sale_price), 0) as gmv,
    ifnull(sum(gross_profit), 0) as gross_profit
from sold_lines
group by all
