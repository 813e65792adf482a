"""Readers and writers: exported table folders, raw invoice feeds, CSV staging
and relational databases over JDBC."""
