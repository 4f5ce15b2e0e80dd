select
    strftime(created_at, '%Y-%m') as year_month,
    count(*) as line_count,
    ifnull(sum(sale_price), 0) as gmv
from sold_lines
group by all
