"""Schema-checked scans of Parquet or JSON tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.schemas import TABLES, check_schema


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", what: str | None = None) -> DataFrame:
    """Read ``path`` with a declared schema.

    For Parquet the file footers are checked against ``schema`` first (this
    reads metadata only), so a column of the wrong type fails before any row
    is read. The scan then uses the declared schema, which keeps column
    pruning and filter pushdown intact.
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        check_schema(reader.load(path).schema, schema, what or path)
    return reader.schema(schema).load(path)


def read_json_strictly(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema, and raise where a list column
    holds something other than a list or null. A plain read would turn such a
    value into null without a word. Missing keys are null."""
    value = F.col("value")

    def column(field: T.StructField) -> Column:
        key = "$." + field.name
        found = F.variant_get(value, key, field.dataType.simpleString())
        if isinstance(field.dataType, T.ArrayType):
            kind = F.schema_of_variant(F.variant_get(value, key, "variant"))
            return F.when(kind.startswith("ARRAY"), found).when(
                F.coalesce(kind, F.lit("VOID")) != "VOID", F.raise_error(F.concat(
                    F.lit(f"{field.name} must be a list, not "), kind)))
        return found

    rows = spark.read.option("singleVariantColumn", "value").json(path)
    return rows.select(*[column(f).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table from a folder holding ``<name>.parquet`` files."""
    return read_table(spark, table_path(tables_dir, name), TABLES[name], what=name)
