"""Readers for the change logs, the bulk snapshot and the raw message feed."""
