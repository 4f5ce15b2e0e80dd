select calendar.*, count(order_item_id) as line_count, ifnull(sum(sale_price), 0) as gmv
from dim_date as calendar
left join sold_lines on created_at::date = calendar.date
group by all
