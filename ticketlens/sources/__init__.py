"""Readers and writers: declared-schema tables, file formats, committed versions, schema evolution."""
