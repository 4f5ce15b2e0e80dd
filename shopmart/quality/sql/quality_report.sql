select *, failures = 0 as passed
from (
    select model, 'not_null' as kind, column_name as target, failures from check_not_null_staging
    union all
    select model, 'not_null', column_name, failures from check_not_null_marts
    union all
    select model, 'expression', rule, failures from check_expression
    union all
    select model, 'unique', column_name, count(value)
    from unique_columns left join check_unique using (model, column_name)
    group by all
    union all
    select model, 'accepted_values', column_name, count(value)
    from allowed_values left join check_accepted_values using (model, column_name)
    group by all
    union all
    select model, 'relationships', column_name, ifnull(sum(row_count), 0)::bigint
    from foreign_keys left join check_relationships using (model, column_name)
    group by all
    union all
    select model, 'unique_combination', column_names, count(row_count)
    from (values
        ('fct_sessions', 'session_id,user_id'), ('fct_purchase_funnels', 'session_id,step_no')
    ) as checked(model, column_names)
    left join check_unique_combination using (model, column_names)
    group by all
    union all
    select 'fct_orders', 'item_count', 'num_of_item', count(*) from check_order_item_count
)
