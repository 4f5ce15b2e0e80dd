-- The newest account of each email address.
select distinct on (email)
    id as user_id,
    * exclude (id),
    case when contains(email, '@') then split_part(email, '@', 2) end as email_domain,
    case when email is not null then split_part(email, '@', 1) end as email_local
from raw_users
order by email, created_at desc nulls last, id desc
