select
    source,
    batch_no,
    mark,
    count(*) as row_count,
    count(*) filter (is_late) as late_rows,
    count(distinct user_id) filter (ifnull(stored_since > batch_no, true)) as lost_users
from (
    select *, min(batch_no) filter (not is_late) over (partition by source, user_id) as stored_since
    from marked_activity
)
group by all
