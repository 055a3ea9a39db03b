"""Runnable jobs: each reads a dataset folder of stored tables and returns a DataFrame.

Every job takes ``(spark, base)``, where ``base`` holds ``<table>.parquet``
folders, and reads whole tables. Jobs that write use a fresh folder under the
session's shared checkpoint folder.
"""
