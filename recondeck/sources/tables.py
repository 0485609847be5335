"""Table scans with a declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recondeck import schemas
from recondeck.session import work_dir


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str = "table") -> None:
    """Raise unless every declared column exists with the declared type.
    Nullability is not compared: Parquet does not enforce it."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, check it against its declared schema
    (from the file footers, before any row is read) and return the declared
    columns in declared order."""
    declared = schema if schema is not None else schemas.BY_NAME.get(name)
    df = spark.read.parquet(table_path(base_dir, name))
    if declared is None:
        return df
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def table_scan(spark: SparkSession, schema: T.StructType, *, path: str | None = None,
               jdbc_url: str | None = None, table: str | None = None,
               key: str | None = None, bounds: tuple[int, int] | None = None,
               num_partitions: int | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read one source table with its declared schema.

    Parquet (``path``): Spark splits the files itself; the schema is checked
    from the footers first. A relational database (``jdbc_url`` + ``table``):
    the read is split into ``num_partitions`` key ranges over ``bounds``; the
    JDBC reader's ranges are half-open, so a row on a boundary is read once.
    """
    if path is not None:
        df = spark.read.parquet(path)
        check_schema(df.schema, schema, path)
        return df.select(*[f.name for f in schema.fields])
    if jdbc_url is None or table is None:
        raise ValueError("give either path or jdbc_url and table")
    reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if key is not None and bounds is not None and num_partitions:
        reader = (reader.option("partitionColumn", key)
                  .option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1] + 1))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    check_schema(df.schema, schema, table)
    return df.select(*[f.name for f in schema.fields])


#: Rows that one task can sort quickly.
ROWS_IN_BUCKET = 2_000_000


def bucket_count(*tables: DataFrame) -> int:
    """How many buckets tables that join each other need. Each join and each grouping
    starts a task for every bucket, however few rows it asks for, so small tables get few."""
    return 1 + max(df.count() for df in tables) // ROWS_IN_BUCKET


def bucketed_by_key(df: DataFrame, key: str, name: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` once to a new shared work folder, bucketed and sorted by
    ``key``, and read it back. Any number of joins and groupings on the key then
    run without moving its rows, and a key range reads only part of each file.

    A bucket is one task, so use it for tables whose keys repeat little. Tables that
    join each other need the same number of ``buckets``, such as their ``bucket_count``;
    by default it is that of shuffle partitions."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", work_dir(spark, name)).saveAsTable(table))
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog's entry: the files stay, and ``stored`` knows their buckets
    return stored
