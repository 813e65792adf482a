"""Warehouse plans: feed typing, normalisation, star schema, mart, loads and reports."""
