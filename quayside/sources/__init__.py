"""Readers and writers: input tables, run configuration, landed files, the catalog and reports."""
