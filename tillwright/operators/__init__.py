"""Reusable DataFrame operators: keys, assignment, checks, upserts and history."""
