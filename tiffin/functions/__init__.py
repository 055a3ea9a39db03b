"""Column expressions: parsing raw text, rounding, keyed hashing, text clean-up.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation on the JVM.
"""
