"""Delimited files whose columns are found by the names in their header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T


def read_by_header(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, options: Mapping[str, object]) -> DataFrame:
    """The columns of ``schema`` from headed files, in whatever order the files have them.

    A missing name is an error, as is a file whose header differs from the
    first file's.  Further columns are ignored.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    fields = {field.name: field for field in schema}
    names = header_names(spark, paths, schema, options)
    in_file_order = T.StructType([fields.get(name, T.StructField(name, T.StringType())) for name in names])
    return _reader(spark, options).schema(in_file_order).csv(paths).select(*schema.names)


def header_names(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, options: Mapping[str, object]) -> list[str]:
    """The column names of the first file, in its order; all of ``schema`` must be among them."""
    names = _reader(spark, options).csv(paths).columns or schema.names  # no files, no header
    missing = [name for name in schema.names if name not in names]
    if missing:
        raise ValueError(f"{paths}: no column named {', '.join(missing)} in the header {names}")
    return names


def _reader(spark: SparkSession, options: Mapping[str, object]) -> DataFrameReader:
    return spark.read.options(header=True, enforceSchema=False, **options)
