select
    category,
    count(*) as line_count,
    sum(sale_price) as total_sale,
    sum(retail_price) as total_retail,
    1 - total_sale / nullif(total_retail, 0) as discount_rate
from sold_lines
join dim_products using (product_id)
where sale_price is not null and retail_price is not null
group by category
