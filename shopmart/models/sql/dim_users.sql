select
    user_id, email_domain, country, traffic_source, created_at,
    case
        when account.user_id is not null then 'registered'
        when user_id = -1 then 'unknown'
        else 'inferred'
    end as user_type
from stg_users as account
full join (select user_id from named_users union select -1) as named using (user_id)
