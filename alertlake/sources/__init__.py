"""Readers for alert tables, broker topics and keyed tables."""
