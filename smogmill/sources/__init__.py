"""Readers and sinks: declared schemas, landing files, keyed tables and published directories."""
