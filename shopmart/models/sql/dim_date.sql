-- The calendar as of the year 2026.
select
    strftime(d, '%Y%m%d')::int as date_key,
    d::date as date,
    year(d)::int as year,
    month(d)::int as month,
    day(d)::int as day,
    printf('%d-W%02d', isoyear(d), week(d)) as iso_year_week,
    left(d::varchar, 7) as year_month,
    strftime(d, '%A') as day_of_week_en,
    '月火水木金土日'[isodow(d)] as day_of_week_ja,
    isodow(d) >= 6 as is_weekend
from range(date '2016-01-01', date '2029-01-01', interval 1 day) as days(d)
