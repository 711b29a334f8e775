"""Operators over a corpus of legacy SQL scripts."""
