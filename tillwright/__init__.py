"""Spark-native retail sales warehouse.

Raw invoice feeds are typed and validated, normalised into entity and invoice
tables, loaded into a star schema (customer, branch, product and calendar
dimensions around an invoice fact) and flattened into a wide sales mart for
dashboards.  Every step is a DataFrame plan over Parquet so Catalyst can push
filters into scans, prune columns and pick join strategies at runtime.
"""

__version__ = "0.1.0"
