"""Readers: hour-partitioned text logs, log tables and the report table."""
