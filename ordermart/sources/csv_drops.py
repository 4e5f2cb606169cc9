"""Read header CSV files by column name, each file by its own header.

Spark's CSV reader takes the column names from one file and binds every other file by
position, so files with another column order would silently swap values. Here all files are
read at once by position, and each row's values are then put in place by its file's header.
Only file names and headers reach the driver, and the plan does not grow with the number of
headers.
"""

from __future__ import annotations

import re
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Headers read at a time.
HEADER_THREADS = 16


def read_by_header(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of all CSV files under ``paths`` (files, folders or globs), every value as text.

    Files start with a header record and may have any number of columns. A column that a
    file lacks is NULL there. Without any header the result has no columns. File names with
    brackets fail, as Spark takes them for patterns.
    """
    # multiLine keeps quoted line breaks inside a value.
    options = {"header": "true", "multiLine": "true", "escape": '"', "recursiveFileLookup": "true"}
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    files = sorted((re.sub(r"([\\*?\[\]{}])", r"\\\1", r.path), r.uri)
                   for r in listed.select("path", F.col("_metadata.file_path").alias("uri")).collect())
    with ThreadPool(HEADER_THREADS) as pool:
        headers = pool.map(lambda f: spark.read.options(**options).csv(f[0]).columns, files)
    found = [(path, uri, header) for (path, uri), header in zip(files, headers) if header]
    if not found:
        return spark.createDataFrame([], T.StructType())
    exact = spark.conf.get("spark.sql.caseSensitive") == "true"
    names: dict[str, str] = {}
    places = []
    for _, uri, header in found:
        keys = [c if exact else c.lower() for c in header]
        for key, name in zip(keys, header):
            names.setdefault(key, name)
        places.append((uri, {key: at for at, key in enumerate(keys)}))
    by_file = spark.createDataFrame([(uri, [at.get(key) for key in names]) for uri, at in places],
                                    "_file string, _places array<int>")
    by_position = T.StructType([T.StructField(f"_c{i}", T.StringType())
                                for i in range(max(len(header) for *_, header in found))])
    rows = (spark.read.options(**options).schema(by_position).csv([path for path, *_ in found])
            .select(F.array(*by_position.names).alias("_values"), F.col("_metadata.file_path").alias("_file"))
            .join(F.broadcast(by_file), "_file"))
    return rows.select(*[F.get("_values", F.col("_places")[i]).alias(name)
                         for i, name in enumerate(names.values())])
