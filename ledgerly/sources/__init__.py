"""Declared schemas, typed readers and sinks."""
