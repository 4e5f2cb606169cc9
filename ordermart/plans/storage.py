"""Day-partitioned Parquet layers and their catalog tables.

Writes replace the whole table by default; ``replace="days"`` replaces only the day
partitions present in the written rows and keeps the others. Reads always pass the
declared schema, so an empty layer still has its columns, and put ``dt`` back where
the schema has it (a partition column otherwise comes back last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_by_day(df: DataFrame, path: str, replace: str = "table",
                 rebalance: bool = False, day: str = "dt") -> None:
    """Write ``df`` as Parquet partitioned by ``day``.

    ``replace``: ``"table"`` drops every existing day first; ``"days"`` replaces only the
    days present in ``df``. ``rebalance`` asks adaptive execution to cluster rows by day
    (splitting large days) so each task writes few, large files.
    """
    if replace not in ("table", "days"):
        raise ValueError(f"replace must be 'table' or 'days', not {replace!r}")
    if rebalance:
        df = df.hint("rebalance", day)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if replace == "days" else "static")
     .partitionBy(day)
     .parquet(path))


def read_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned layer with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f"`{c}`" for c in schema.fieldNames()])


def _ddl(schema: T.StructType, day: str) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != day]
    day_type = schema[day].dataType.simpleString()
    return ", ".join(cols + [f"`{day}` {day_type}"])


def register_by_day(spark: SparkSession, database: str, table: str, path: str,
                    fallback_schema: T.StructType, day: str = "dt", infer: bool = True) -> str:
    """Create the database and a Parquet table over ``path`` partitioned by ``day`` if
    absent, then synchronise its partitions. Returns the qualified table name.

    The table's columns are taken from the written files; ``fallback_schema`` is used
    when nothing has been written yet or ``infer`` is false.
    """
    try:
        if not infer:
            raise LookupError("schema given")
        written = spark.read.parquet(path).schema
        schema = T.StructType([written[c] if c in written.fieldNames() else fallback_schema[c]
                               for c in fallback_schema.fieldNames()])
    except Exception:
        schema = fallback_schema
    qualified = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema, day)}) "
              f"USING PARQUET PARTITIONED BY (`{day}`) LOCATION '{path}'")
    sync_partitions(spark, qualified)
    return qualified


def sync_partitions(spark: SparkSession, qualified: str) -> None:
    """Add day partitions found on storage and drop those whose folders are gone."""
    spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
