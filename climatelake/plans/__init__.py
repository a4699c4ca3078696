"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, data_dir, **parameters)``: it reads the named Parquet tables
from ``data_dir``, writes the tables it builds (bronze, silver, gold, work) under the
session's shared folder (see ``climatelake.session``), and returns the result as a
DataFrame.
"""
