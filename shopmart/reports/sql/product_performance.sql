with viewed as (
    select ltrim(viewed_product_id, '0') as number, count(*) as views
    from fct_pageviews
    group by all
),
sold as (
    select product_id, count(*) as units, sum(sale_price) as sales from sold_lines group by all
),
held as (
    select product_id, count(*) - count(sold_at) as units from raw_inventory_items group by all
)
select
    id as product_id,
    ifnull(viewed.views, 0) as views,
    ifnull(sold.units, 0) as units_sold,
    ifnull(sold.sales, 0) as gmv,
    ifnull(held.units, 0) as unsold_units,
    units_sold / viewed.views as units_per_view
from raw_products
left join viewed on viewed.number = id::varchar
left join sold on sold.product_id = id
left join held on held.product_id = id
