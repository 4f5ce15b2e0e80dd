"""Data quality tests: expectations for each model and the jobs that find violations."""
