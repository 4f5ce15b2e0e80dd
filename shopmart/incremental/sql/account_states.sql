-- Every state of every account; the initial load comes before any delivery.
select *, -2147483648 as batch_no from raw_users
union all
select * from raw_user_updates
