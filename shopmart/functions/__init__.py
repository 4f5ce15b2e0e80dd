"""Column expressions shared by the models and reports, implemented without Python UDFs."""
