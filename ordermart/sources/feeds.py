"""Read feed tables by column name into their declared types.

Feeds are bound by name, never by position: a declared column is cast to its declared
type (bad text becomes NULL instead of failing the job), a missing declared column is
NULL, and columns the declaration does not know are kept after the declared ones.
Nothing is filtered, trimmed or deduplicated here.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.sources.csv_drops import read_by_header

# Spellings of a 0/1 flag that a plain integer cast would turn into NULL.
_TRUE_TEXT = ("true",)
_FALSE_TEXT = ("false",)


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def lenient_cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``col`` to ``target``; values that do not parse become NULL."""
    if source == target:
        return col
    if isinstance(source, T.StringType):
        text = F.trim(col)
        text = F.when(text == "", None).otherwise(text)
        if isinstance(target, T.IntegralType):
            lowered = F.lower(text)
            as_number = text.try_cast("decimal(38,6)")
            whole = F.when(as_number == F.floor(as_number), as_number.try_cast(target))
            return (F.when(lowered.isin(*_TRUE_TEXT), F.lit(1).cast(target))
                    .when(lowered.isin(*_FALSE_TEXT), F.lit(0).cast(target))
                    .otherwise(F.coalesce(text.try_cast(target), whole)))
        return text.try_cast(target)
    return col.try_cast(target)


def bind_by_name(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, typed, then any extra columns."""
    by_lower = {c.lower(): c for c in df.columns}
    declared = {f.name.lower() for f in schema.fields}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(lenient_cast(quoted(source), df.schema[source].dataType,
                                     field.dataType).alias(field.name))
    if keep_extra:
        cols += [quoted(c) for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


def read_typed(spark: SparkSession, path: str | list[str], schema: T.StructType,
               fmt: str = "parquet", keep_extra: bool = True, infer: bool = False) -> DataFrame:
    """Read ``path`` in ``fmt`` and bind it to ``schema`` by column name.

    Each CSV file is bound by its own header, with every value as text; the declared types
    then come from the by-name casts. ``infer`` turns on Spark's type inference for the
    other columns, which costs an extra pass and fails if the files' headers differ.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv" and not infer:
        return bind_by_name(read_by_header(spark, paths), schema, keep_extra)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("multiLine", "true").option("escape", '"')
                  .option("inferSchema", "true").option("enforceSchema", "false"))
    return bind_by_name(reader.load(paths), schema, keep_extra)


def read_csv_drops(spark: SparkSession, paths: str | list[str],
                   schema: T.StructType = schemas.ORDERS) -> DataFrame:
    """The declared columns of all CSV drop files under ``paths``, each bound by its own header."""
    return read_typed(spark, paths, schema, "csv", keep_extra=False)


def read_orders(spark: SparkSession, path, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """The orders feed typed by name; nothing filtered, trimmed or deduplicated."""
    return read_typed(spark, path, schemas.ORDERS, fmt, infer=infer)


def read_restaurants(spark: SparkSession, path, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """The restaurant snapshot typed by name; repeated keys stay."""
    return read_typed(spark, path, schemas.RESTAURANTS, fmt, infer=infer)


def read_restaurant_changes(spark: SparkSession, path, fmt: str = "parquet",
                            infer: bool = False) -> DataFrame:
    """The restaurant change log typed by name; copies stay."""
    return read_typed(spark, path, schemas.RESTAURANT_CHANGES, fmt, infer=infer)


class FeedTables:
    """The three feeds of one feed folder, as lazy typed DataFrames.

    Each table is resolved on first use, so a job that reads only the orders does not
    list or open the other tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    @cached_property
    def orders(self) -> DataFrame:
        return read_orders(self._spark, table_path(self.folder, schemas.ORDERS_TABLE))

    @cached_property
    def restaurants(self) -> DataFrame:
        return read_restaurants(self._spark, table_path(self.folder, schemas.RESTAURANTS_TABLE))

    @cached_property
    def changes(self) -> DataFrame:
        return read_restaurant_changes(self._spark, table_path(self.folder, schemas.CHANGES_TABLE))


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def load_feeds(spark: SparkSession, folder: str) -> FeedTables:
    """Typed feeds of a folder holding ``delivery_orders``, ``restaurants`` and
    ``restaurant_changes`` Parquet tables."""
    return FeedTables(spark, folder)
