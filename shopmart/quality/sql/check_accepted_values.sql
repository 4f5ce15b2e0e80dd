select model, column_name, value, count(*) as row_count
from model_cells
join allowed_values using (model, column_name)
where not list_contains(allowed, value)
group by all
