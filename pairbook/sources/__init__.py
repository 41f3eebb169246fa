"""Readers and writers: landed tables, raw order lines and CSV sinks."""
