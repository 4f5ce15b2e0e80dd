with latest as (
    select distinct on (id) * from account_states order by id, batch_no desc
),
registered as (
    select distinct on (email) * rename (id as user_id)
    from latest
    order by email, created_at desc nulls last, id desc
)
select
    user_id,
    string_split(email, '@')[2] as email_domain,
    registered.country,
    registered.traffic_source,
    registered.created_at,
    case
        when registered.user_id is not null then 'registered'
        when user_id = -1 then 'unknown'
        else 'inferred'
    end as user_type,
    previous.user_type as previous_user_type
from registered
full join (select user_id from named_users union select -1) as named using (user_id)
left join dim_users as previous using (user_id)
