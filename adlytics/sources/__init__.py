"""Readers and writers: raw exports, request tables, stored tables."""
