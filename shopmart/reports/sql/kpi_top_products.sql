select
    row_number() over (order by count(*) desc, product_id)::int as rank,
    product_id,
    category,
    brand,
    count(*) as units,
    ifnull(sum(sale_price), 0) as gmv
from sold_lines
left join dim_products using (product_id)
group by product_id, category, brand
qualify rank <= 100
