"""Reusable DataFrame operators: ids, lookups, checks, ranking and graph steps."""
