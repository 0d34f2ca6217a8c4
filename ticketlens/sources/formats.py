"""JSON, CSV and Parquet readers and writers with declared schemas.

Writers keep every column (JSON writes nulls explicitly), CSV has a header
and quotes text, and times keep microseconds. Readers never infer: they take
the declared schema. JSON is read either as one object per line or as one
array of objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT,
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}


def _nested_as_json(df: DataFrame) -> DataFrame:
    """CSV holds scalars only: arrays, maps and structs become JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    _nested_as_json(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def read_json(spark: SparkSession, path: str, schema: StructType, one_array: bool = False) -> DataFrame:
    """Read one JSON object per line, or files that each hold one array of objects. A row that doesn't parse is an error."""
    reader = spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").option("multiLine", one_array)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_format(df: DataFrame, path: str, fmt: str) -> None:
    {"json": write_json, "csv": write_csv, "parquet": write_parquet}[fmt](df, path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    return {"json": read_json, "csv": read_csv, "parquet": read_parquet}[fmt](spark, path, schema)
