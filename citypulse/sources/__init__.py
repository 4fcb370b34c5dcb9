"""Readers and writers: typed tables, raw text files, the keyed ping store
and JSON document collections."""
