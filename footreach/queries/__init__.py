"""Predefined queries over a folder of input tables: ``query(spark, folder) -> DataFrame``.

Queries that write files also accept an ``output`` folder. It defaults to the current run's scratch
folder, which is deleted when the application ends.
"""
