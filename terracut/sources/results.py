"""Writing and reading query results as CSV files that round-trip losslessly."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, to_json, unhex
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from terracut.sources.catalog import quote
from terracut.sources.folders import Location, join, unique_name
from terracut.sources.parquet import Output

log = logging.getLogger(__name__)

RESULTS_FOLDER = "query-results"

# RFC 4180 quoting with whitespace preserved. Null is an empty field and the empty string is "".
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _csv_conversions(field: StructField) -> tuple[Column, Column] | None:
    """Return (encode, decode) expressions if CSV doesn't support the type: hex for binary, JSON for nested types."""
    column = col(quote(field.name))
    if isinstance(field.dataType, BinaryType):
        return F.hex(column), unhex(column)
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        json_options = {"timestampFormat": CSV_DIALECT["timestampFormat"]}
        return to_json(column, json_options), from_json(
            column, field.dataType, json_options
        )
    return None


def write_result(
    result: DataFrame, results_location: Location, label: str = "query"
) -> Output:
    """Store a result in a new folder under ``query-results/``; earlier results are kept."""
    name = unique_name(label)
    location = join(results_location, RESULTS_FOLDER, name)
    encoded = {
        field.name: codec[0]
        for field in result.schema
        if (codec := _csv_conversions(field))
    }
    result.withColumns(encoded).write.options(**CSV_DIALECT).csv(location)
    log.info("stored the result in %s", location)
    return Output(
        name,
        location,
        lambda: read_result(result.sparkSession, location, result.schema),
    )


def read_result(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Read a query result from CSV, decoding binary and nested columns."""
    decoded = {
        field.name: codec[1] for field in schema if (codec := _csv_conversions(field))
    }
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field.name in decoded else field
            for field in schema
        ]
    )
    # The reader parses empty fields and any text equal to nullValue as null, which by default
    # includes "". A random sentinel that no file contains ensures that only empty fields become null.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(str(location), csv_schema).withColumns(decoded)
