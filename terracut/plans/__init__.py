"""Jobs and reports.

Each module provides composable functions on DataFrames or locations, and *named queries* with the
signature ``(spark, data_dir)`` that run them on a data folder. Some accept ``region`` or other
keyword arguments, and those that write accept an ``output`` folder, defaulting to scratch space. A
``.sql`` file next to a module defines a query's expected result independently, in DuckDB SQL.
"""
