"""Declared schemas, table readers, lookups and sinks."""
