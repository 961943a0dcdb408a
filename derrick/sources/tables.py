"""Reading the operational tables.

A source is either a path (a folder holding ``<table>.parquet`` files or lake
folders named after the tables) or a :class:`JdbcSource` for the operational
database itself. Either way each table comes back with its declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from derrick.sources.schemas import PRIMARY_KEYS, SCHEMAS, conform


@dataclass(frozen=True)
class JdbcSource:
    """Connection to the operational database.

    Tables are read in ``num_partitions`` parallel ranges of their serial
    primary key, so no single task pulls a whole table. ``properties`` holds
    the driver class, user and password.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 64
    fetch_size: int = 10_000

    def reader(self, spark: SparkSession):
        r = spark.read.format("jdbc").option("url", self.url)
        r = r.option("fetchsize", str(self.fetch_size)).option("preferTimestampNTZ", "true")
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _table_path(spark: SparkSession, root: str, table: str) -> str:
    root = root.rstrip("/")
    single = f"{root}/{table}.parquet"
    return single if path_exists(spark, single) else f"{root}/{table}"


def _jdbc_bounds(spark: SparkSession, source: JdbcSource, table: str) -> tuple[int, int]:
    key = PRIMARY_KEYS[table]
    row = (
        source.reader(spark)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_table(spark: SparkSession, source: str | JdbcSource, table: str) -> DataFrame:
    """Every row and declared column of ``table`` from ``source``."""
    if table not in SCHEMAS:
        raise KeyError(f"unknown table {table!r}; known: {sorted(SCHEMAS)}")
    if isinstance(source, JdbcSource):
        lo, hi = _jdbc_bounds(spark, source, table)
        df = (
            source.reader(spark)
            .option("dbtable", table)
            .option("partitionColumn", PRIMARY_KEYS[table])
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1))
            .option("numPartitions", str(source.num_partitions))
            .load()
        )
        return conform(df, table)
    df = spark.read.schema(_read_schema(spark, source, table)).parquet(_table_path(spark, source, table))
    return conform(df, table)


def _read_schema(spark: SparkSession, root: str, table: str):
    """Declared schema, plus the lake's day column when the folder is partitioned.

    Giving the reader the schema skips inference over every file footer.
    """
    path = _table_path(spark, root, table)
    if path.endswith(".parquet"):
        return SCHEMAS[table]
    inferred = spark.read.parquet(path).schema
    declared = SCHEMAS[table]
    return StructType([*declared.fields, *(f for f in inferred.fields if f.name not in declared.fieldNames())])


def read_tables(spark: SparkSession, source: str | JdbcSource, tables=None) -> dict[str, DataFrame]:
    """``read_table`` for several tables (all seven by default)."""
    return {t: read_table(spark, source, t) for t in (tables or SCHEMAS)}


def scan_query(spark: SparkSession, source: JdbcSource, sql: str) -> DataFrame:
    """Have the database evaluate ``sql`` and read its (small) result."""
    return source.reader(spark).option("query", sql).load()
