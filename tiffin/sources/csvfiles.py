"""Headed UTF-8 CSV files holding raw text columns, written and read losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's CSV writer trims outer white space by default; raw data keeps it.
_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_text_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write string columns as headed CSV; NULL becomes an empty field, '' a quoted one.

    Files have a limited number of rows, as one with line breaks in its values is read by one task.
    """
    df.write.mode("overwrite").options(**_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_text_csv(
    spark: SparkSession, path: str, columns: list[str], multiline: bool = False
) -> DataFrame:
    """Read headed CSV with every column as text, keeping outer spaces and NULLs.

    ``multiline`` reads quoted values that contain line breaks; it makes each
    file one task, so it is off unless values can hold line breaks.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    # An unquoted empty field reads as NULL and a quoted one ("") as ''. The
    # null marker is a control character so that no '' is mistaken for NULL.
    read_opts = dict(_OPTIONS, emptyValue="", nullValue="\u0001", multiLine=str(multiline).lower())
    return spark.read.options(**read_opts).schema(schema).csv(path)
