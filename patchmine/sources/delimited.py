"""Lossless CSV reading and writing for arbitrary strings.

Null is written as an empty field and the empty string as a quoted empty field, following PostgreSQL. Values may
span lines, so files are not splittable; rows per file are capped to preserve read parallelism.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

MAX_ROWS_PER_FILE = 250_000

# With default options, the parser rewrites carriage returns and treats NUL as an escape character.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(texts: DataFrame, folder: str) -> None:
    """Write a DataFrame of string columns to a new directory of CSV files, each with a header."""
    texts.write.options(**_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of ``write_csv``, distinguishing nulls from empty strings."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    # Spark reads even a quoted value as null if it equals ``nullValue``, so use a random sentinel absent from the data.
    options = {
        **_DIALECT,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(folder)
