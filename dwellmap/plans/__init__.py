"""Reports grouped by topic. Each is a function that takes ``(spark, tables_dir)`` and returns a DataFrame.

The logic lives in DataFrame transformations defined alongside each report, which accept parsed rows from
any source. A ``.sql`` file with the same name as the report specifies its result independently; see
:mod:`dwellmap.specs`.
"""
