"""Reports over the logs, the join and the report table."""
