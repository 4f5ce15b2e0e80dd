select child.model, child.column_name, child.value::bigint as value, count(*) as row_count
from model_cells as child
join foreign_keys using (model, column_name)
anti join model_cells as parent
    on parent.model = dimension and parent.column_name = dimension_key
    and parent.value = child.value
where child.value is not null
group by all
