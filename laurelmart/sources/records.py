"""Readers for JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a field's inferred type differs from its declared type."""


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read records with ``schema`` in a single pass. The read fails on any record that does not conform."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_records_inferred(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Infer types from all records, validate them against ``schema`` and return its columns.

    Fields with no value in any record are null. Fields not in ``schema`` are dropped.
    """
    # Without dropFieldIfAllNull, an all-null field would be inferred as a string.
    inferred_schema = spark.read.json(
        path, mode="FAILFAST", dropFieldIfAllNull=True
    ).schema
    mismatches = [
        f"{field.name} is {field.dataType.simpleString()}, not {schema[field.name].dataType.simpleString()}"
        for field in inferred_schema
        if field.name in schema.names and field.dataType != schema[field.name].dataType
    ]
    if mismatches:
        raise SchemaMismatch(
            f"the records at {path} do not fit: {'; '.join(mismatches)}"
        )
    return read_records(spark, path, schema)
