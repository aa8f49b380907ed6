"""The jobs: each reads its inputs by location and returns a DataFrame.

Functions named ``run_*`` take ``(spark, tables)`` where ``tables`` is a folder
holding one ``<name>.parquet`` table per input; the other functions work on
DataFrames and can be composed freely.
"""
