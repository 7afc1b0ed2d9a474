"""Pipeline jobs, with one module per publication type.

Each module has up to three layers: DataFrame-to-DataFrame transformations; load jobs, which take
landed fetches, target stores and a run log; and query entry points, which take a SparkSession and
a data directory and wire the other two layers together.
"""
