"""Read the ticket tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.schemas import EXTRACT_TABLES, SCHEMAS
from ticketlens.session import new_work_dir

FILE_ORDER = "_file_order"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, file_order: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder`` (a Parquet file or directory).

    With ``file_order`` the frame gains ``_file_order``, a sortable
    (file path, row index) struct taken from the Parquet scan metadata. It
    stands in for "first row in the file" rules without a global sort or a
    single-partition read.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if file_order:
        df = df.withColumn(
            FILE_ORDER,
            F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
    return df


def read_extract(spark: SparkSession, folder: str, file_order: bool = False) -> dict[str, DataFrame]:
    """The eight extract tables as a name -> DataFrame mapping."""
    return {name: read_table(spark, folder, name, file_order) for name in EXTRACT_TABLES}


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that several steps read."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_source(folder: str, name: str) -> str:
    """The path from which a stream reads table ``name``: one file or a folder of files.

    A stream lists its source as a directory; the braces make a pattern of the path, which also matches a single file.
    """
    return f"{folder}/{{{name}.parquet}}"
