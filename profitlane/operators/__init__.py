"""Reusable DataFrame operators: dedupe, merges, calendar, allocation, ranking."""
