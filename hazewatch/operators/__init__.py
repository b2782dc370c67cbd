"""Relational and changelog operators composed from the DataFrame API."""
