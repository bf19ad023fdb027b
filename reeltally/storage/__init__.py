"""Storage utilities for named tables, daily partitions, upserts and scratch folders."""
