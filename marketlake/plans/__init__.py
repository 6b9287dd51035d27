"""Jobs and named queries: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the raw tables (``bronze_bars.parquet``,
``vendor_files.parquet`` and so on). Jobs that write tables put them in a new
folder under the session's shared checkpoint folder and return what they
read back.
"""
