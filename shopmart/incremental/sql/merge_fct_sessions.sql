select * from fct_sessions
