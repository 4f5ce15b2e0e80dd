-- The URI is taken apart at its slashes; the first part is the empty text before the first one.
with segments as (
    select
        *,
        string_split(uri, '/') as part,
        case when uri is not null then '' end as no_match,
        [part[1], part[2], part[4], part[6]] = ['', 'department', 'category', 'brand']
            and part[3] <> '' and part[5] <> '' and part[7] <> '' as is_department
    from stg_events
)
select
    * exclude (part, no_match, is_department) replace (coalesce(user_id, -1) as user_id),
    if(starts_with(uri, '/product/'), regexp_extract(part[3], '^[0-9]*'), no_match)
        as viewed_product_id,
    if(is_department, part[3], no_match) as viewed_department_gender,
    if(is_department, part[5], no_match) as viewed_category,
    if(is_department, part[7], no_match) as viewed_brand
from segments
