select model, column_name, value, count(*) as row_count
from model_cells
join unique_columns using (model, column_name)
where value is not null
group by all
having count(*) > 1
