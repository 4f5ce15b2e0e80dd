select
    (3 - bit_count(grouping(department, category, brand)))::int as level,
    department,
    category,
    brand,
    count(*) as line_count,
    ifnull(sum(sale_price), 0) as gmv,
    ifnull(sum(gross_profit), 0) as gross_profit
from sold_lines
left join dim_products using (product_id)
group by rollup (department, category, brand)
