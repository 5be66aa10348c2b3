"""Incremental and streaming processing of landed export files."""
