with members as (
    select *, count(*) over (partition by product_id) as baskets
    from (select distinct order_id, product_id from sold_lines)
)
select
    a.product_id as product_a,
    b.product_id as product_b,
    count(*) as baskets,
    a.baskets as baskets_a,
    b.baskets as baskets_b,
    count(*) * (select count(distinct order_id) from members) / (a.baskets * b.baskets) as lift
from members as a
join members as b on a.order_id = b.order_id and a.product_id < b.product_id
group by a.product_id, b.product_id, a.baskets, b.baskets
having count(*) >= 2
