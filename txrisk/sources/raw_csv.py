"""Reader for the raw CSV extracts."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180 quoting. Surrounding whitespace and backslashes are preserved, and empty fields are read as null.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def read_csv_extract(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header into ``schema``, failing on a value of the wrong type.

    Columns are matched by normalized name in any order (``TransactionID`` matches ``transaction_id``); unknown
    columns are dropped. ``multi_line`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    fields_by_name = {_normalize_column_name(field.name): field for field in schema}
    header = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(path).columns
    fields = [
        fields_by_name.get(
            _normalize_column_name(name), StructField(name, StringType())
        )
        for name in header
    ]
    missing_columns = sorted(set(schema.names) - {field.name for field in fields})
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multi_line, mode="FAILFAST")
    return reader.schema(StructType(fields)).csv(path).to(schema)
