"""Readers and writers: raw text tables, registry JSON records, CSV exports, sinks."""
