-- The thirteen fields of a line are split off by one pattern, unquoted, and then typed.
with split as (
    select
        line_id,
        [
            nullif(if(starts_with(token, '"'), replace(token[2:-2], '""', '"'), token), '')
            for token in regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] as field,
        regexp_extract(field[5][20:], '([+-])(\d\d):?(\d*)', ['sign', 'hours', 'minutes']) as zone
    from raw_event_feed
    where regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){13}')
),
typed as (
    select
        line_id,
        try_cast(field[1] as bigint) as id,
        try_cast(field[2] as bigint) as user_id,
        try_cast(field[3] as int) as sequence_number,
        field[4] as session_id,
        try_cast(regexp_extract(field[5], '^.{19}[.\d]*') as timestamp) - to_minutes(
            if(zone.sign = '-', -1, 1)
            * (('0' || zone.hours)::int * 60 + ('0' || zone.minutes)::int)
        ) as created_at,
        field[6] as ip_address,
        field[7] as city,
        field[8] as state,
        field[9] as postal_code,
        field[10] as browser,
        field[11] as traffic_source,
        field[12] as uri,
        field[13] as event_type
    from split
    where regexp_full_match(field[1], '[+-]?\d+') and id is not null
        and (field[2] is null or regexp_full_match(field[2], '[+-]?\d+') and user_id is not null)
        and regexp_full_match(field[3], '[+-]?\d+') and sequence_number is not null
        and session_id is not null
        and regexp_full_match(
            field[5],
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?([+-](0\d|1[0-8])(:[0-5]\d)?)?'
        )
        and created_at is not null
)
select line_id, id is not null as accepted, typed.* exclude (line_id)
from raw_event_feed
left join typed using (line_id)
