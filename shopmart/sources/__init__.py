"""Readers for the shop's exports and feeds, and table storage."""
