select * exclude (batch_no) rename (id as event_id, browser as browser_name) from raw_events
