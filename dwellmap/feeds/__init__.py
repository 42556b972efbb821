"""Feed formats and the parsers that convert a raw ``line`` into typed columns.

Parsers preserve input columns such as ``folder_day`` and behave the same on text files,
Parquet line tables and streams. Spark prunes any columns a job does not use.
"""
