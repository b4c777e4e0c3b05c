"""Sinks: partitioned tables, single CSV reports, Hive-style text and sorted key/value files."""
