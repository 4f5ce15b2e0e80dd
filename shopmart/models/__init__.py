"""Warehouse models: staging views, intermediate models, four dimensions and six fact tables."""
