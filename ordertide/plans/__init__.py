"""Jobs: each reads its tables from a data folder and returns the result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one ``<table>.parquet``
per table.  The jobs compose the operators in :mod:`ordertide.operators` and
the parsers in :mod:`ordertide.sources`.
"""
