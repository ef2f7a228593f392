"""Sinks: keyed tables, append tables and topics."""
