"""CSV extracts in, partitioned Parquet out, and catalog registration."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_header(name: str) -> str:
    """Header text to a column name: strip, lower-case, spaces to underscores.

    Other punctuation ('+', '/') is kept as it is.
    """
    return name.strip().lower().replace(" ", "_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_header``; two headers may not collide."""
    names = [normalize_header(c) for c in df.columns]
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"two headers normalise to the same column name {n!r}")
        seen.add(n)
    return df.toDF(*names)


def read_csv_extract(spark: SparkSession, path: str,
                     types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read a directory of headed CSV files with declared column types.

    Columns are bound by header name: the header of the extract fixes the
    column order, every file's header is checked against it
    (``enforceSchema=False``, so a file with reordered columns fails instead of
    being misread), all fields are read as text and the columns named in
    ``types`` are then converted with lenient casts (NULL for bad text).
    Headers are normalised with ``normalize_header``.
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    text_schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
    raw = (spark.read.option("header", True).option("enforceSchema", False)
           .schema(text_schema).csv(path))
    df = normalize_names(raw)
    if types:
        df = df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})
    return df


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Parquet at ``path``, or None when nothing is stored there yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, then put it in the place of ``path``.

    If writing fails, ``path`` is as before. The version replaced stays beside it
    as ``<path>.old-<id>``, to go back to or to remove when it is no longer needed.
    """
    version = uuid.uuid4().hex[:12]
    path = path.rstrip("/")
    old, new = f"{path}.old-{version}", f"{path}.new-{version}"
    write(new)
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    files = as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    there = files.exists(as_path(path))
    if there and not files.rename(as_path(path), as_path(old)):
        raise OSError(f"{path} could not be moved; the new version is at {new}")
    if not files.rename(as_path(new), as_path(path)):
        if there:
            files.rename(as_path(old), as_path(path))
        raise OSError(f"{path} could not be replaced; the new version is at {new}")
    spark.catalog.refreshByPath(path)


def write_partitioned(df: DataFrame, path: str, by: str | list[str] = "fiscal_year",
                      mode: str = "overwrite", dynamic: bool = False, placed: bool = False) -> None:
    """Write Parquet partitioned by ``by``.

    ``mode='overwrite'`` with ``dynamic=False`` replaces the whole output once
    the new one is complete (see replace_folder); with ``dynamic=True`` only the partitions present in ``df`` are replaced
    and every other partition is kept. Rows are rebalanced on the partition
    columns first so each partition gets a bounded number of evenly sized
    files rather than one file per task. ``placed`` says that each task already
    holds few partitions, so that this shuffle is not needed.
    """
    cols = [by] if isinstance(by, str) else list(by)
    out = df if placed else df.hint("rebalance", *cols)
    if mode == "overwrite" and not dynamic:
        replace_folder(df.sparkSession, path, lambda new: out.write.partitionBy(*cols).parquet(new))
        return
    writer = out.write.mode(mode).partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make partitioned Parquet at ``path`` queryable as ``name``.

    The schema is taken from the files; partitions are discovered, without
    which the table would read as empty. Registering a name again changes its
    entry in place, so readers find the table at any time: the location moves
    to ``path`` and partitions are added and removed as there. Only other
    columns need a new entry. The files stay. A name whose files the catalog
    owns is refused, because replacing its entry would delete them.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and owns its files")
        if spark.table(name).dtypes == spark.read.parquet(path).dtypes:
            _move_table(spark, name, path.rstrip("/"))
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _move_table(spark: SparkSession, name: str, path: str) -> None:
    """Point a partitioned table and its partitions to ``path``, and list exactly the partitions found there."""
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(path)}")
    for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        values = [part.split("=", 1) for part in partition.split("/")]
        chosen = ", ".join(f"`{column}` = " + ("null" if value == "__HIVE_DEFAULT_PARTITION__" else quoted(unquote(value))) for column, value in values)
        spark.sql(f"ALTER TABLE {name} PARTITION ({chosen}) SET LOCATION {quoted(f'{path}/{partition}')}")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a small published table (a mart, a dimension), replacing the previous version."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
