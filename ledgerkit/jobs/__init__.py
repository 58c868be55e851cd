"""Jobs that build the warehouse tables, layer by layer.

Each module has plain DataFrame transformations, ``*_job`` functions that make them incremental,
and ``(spark, data_dir)`` entry points that run them once on an export directory.
"""
