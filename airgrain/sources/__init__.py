"""Readers: stored API responses, the raw table and the date-partitioned lake."""
