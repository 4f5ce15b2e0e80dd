with sessions as (
    select
        bool_or(event_type is not distinct from 'product') as session_views_a_product,
        count(distinct user_id) <= 1 as session_has_one_login_at_most,
        min(sequence_number) = 1 as session_starts_at_one,
        max(sequence_number) = count(distinct sequence_number) as session_skips_no_number,
        count(*) = count(distinct sequence_number) as session_repeats_no_number
    from raw_events
    group by session_id
),
verdicts as (
    (unpivot sessions on columns(*) into name assumption value holds)
    union all
    select
        event_type || '_event_names_a_' || event_type,
        ifnull(if(event_type = 'product', viewed_product_id, viewed_category) <> '', false)
    from int_events_uri_parsed
    where event_type in ('product', 'department')
)
select
    assumption,
    count(*) as checked,
    count(*) filter (not holds) as violations,
    violations / checked as violation_rate
from verdicts
group by assumption
