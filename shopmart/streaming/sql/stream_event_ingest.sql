select distinct * exclude (line_id, accepted) from append_events where accepted
