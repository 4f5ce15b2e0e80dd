select * from int_users_inferred_in_events
