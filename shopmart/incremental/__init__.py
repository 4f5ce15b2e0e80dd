"""Incremental loads that update tables one delivery (batch) at a time, without a full rebuild."""
