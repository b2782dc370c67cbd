"""Spark jobs that keep an air-quality monitoring database's derived views current.

The inputs are change logs (inserts, updates, deletes) captured from the operational
database, a bulk snapshot of the measurement table and a raw JSON message feed of public
reports. The jobs rebuild current tables from them, replicate tables into keyed document
indexes, and maintain three views: the share of measurements per air-quality level band,
recent pollutant averages per province and the share of districts covered by grid
management areas. Every job is a DataFrame function that runs in batch and, where the
data arrives continuously, inside a Structured Streaming ``foreachBatch``.
"""

__all__ = ["schemas"]
