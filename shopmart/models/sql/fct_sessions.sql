-- Each session's values are listed in event order, and the figures are read off the lists.
with listed as (
    select
        session_id,
        ifnull(user_id, -1) as user_id,
        list(created_at order by created_at) as times,
        list(ifnull(event_type, '')) as types,
        list(uri order by created_at, id, uri) filter (uri is not null) as uris,
        list(traffic_source order by created_at, id, traffic_source)
            filter (traffic_source is not null) as sources,
        list(browser order by created_at, id, browser) filter (browser is not null) as browsers
    from raw_events
    group by all
)
select
    session_id,
    user_id,
    times[1] as started_at,
    times[-1] as ended_at,
    len(times) as event_count,
    len([kind for kind in types if kind in ('home', 'department', 'product')]) as page_view_count,
    list_contains(types, 'product') as has_product,
    list_contains(types, 'cart') as has_cart,
    list_contains(types, 'purchase') as has_purchase,
    list_contains(types, 'cancel') as has_cancel,
    uris[1] as landed_uri,
    uris[-1] as exited_uri,
    sources[1] as traffic_source,
    browsers[1] as browser_name,
    strftime(started_at, '%Y%m%d')::int as started_date_key,
    (floor(epoch(ended_at)) - floor(epoch(started_at)))::bigint as session_duration_sec,
    ['cancelled', 'purchased', 'cart_abandoned', 'browse_only'][
        list_position([has_cancel, has_purchase, has_cart, true], true)
    ] as session_outcome
from listed
