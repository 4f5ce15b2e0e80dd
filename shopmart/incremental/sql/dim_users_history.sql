-- The dimension after every delivery, then runs of consecutive deliveries with equal rows.
with numbers as (
    select 1 as batch_no
    union select batch_no from raw_user_updates
    union select batch_no from raw_events
    union select batch_no from raw_orders
),
deliveries as (
    select batch_no as delivery, lead(batch_no) over turns as next_delivery, rank() over turns as turn
    from numbers
    window turns as (order by batch_no)
),
latest as (
    select distinct on (delivery, id) *
    from account_states
    join deliveries on batch_no <= delivery
    order by delivery, id, batch_no desc
),
registered as (
    select distinct on (delivery, email)
        delivery, id as user_id, string_split(email, '@')[2] as email_domain,
        country, traffic_source, created_at, 'registered' as known_type
    from latest
    order by delivery, email, created_at desc nulls last, id desc
),
named as (
    select distinct delivery, user_id
    from (
        select user_id, batch_no from raw_events
        union select user_id, batch_no from raw_orders where order_id is not null
        union select -1, batch_no from numbers
    )
    join deliveries on batch_no <= delivery
    where user_id is not null
),
states as (
    select
        *,
        ifnull(known_type, if(user_id = -1, 'unknown', 'inferred')) as user_type,
        turn - row_number() over (
            partition by user_id, email_domain, country, traffic_source, created_at, known_type
            order by turn
        ) as run
    from registered
    full join named using (delivery, user_id)
    join deliveries using (delivery)
)
select
    user_id,
    (row_number() over (partition by user_id order by min(delivery)))::int as version_no,
    email_domain, country, traffic_source, created_at, user_type,
    min(delivery) as valid_from_batch,
    last(next_delivery order by delivery) as valid_to_batch,
    valid_to_batch is null as is_current
from states
group by user_id, email_domain, country, traffic_source, created_at, user_type, run
