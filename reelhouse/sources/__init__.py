"""Readers and writers for CSV deliveries, date-partitioned layers, the warehouse and SQL databases."""
