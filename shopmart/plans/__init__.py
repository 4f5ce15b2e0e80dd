"""Multi-model pipelines that build the warehouse and refresh the dashboards."""
