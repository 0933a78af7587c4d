"""Jobs a data team runs: each is a function of ``(spark, source_dir)``.

``source_dir`` holds the raw sources as ``<name>.parquet``.  Jobs that write
tables write new versions under the session's shared output folder (see
:mod:`seedstack.settings`) and return the written rows.
"""
