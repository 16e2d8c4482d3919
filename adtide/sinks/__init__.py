"""Writers: hour-partitioned text, day-partitioned ORC, message topics."""
