"""Layer tables on Parquet: typed overwrite, merge-by-key upsert, and reads.

Tables live at ``{root}/{database}/{table}`` and are partitioned as their
contract declares.  An upsert rewrites only the partitions that receive rows
(dynamic partition overwrite); untouched partitions are never read or written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.contracts import TableContract
from gridlens.session import stored


def layer_path(root: str, contract: TableContract) -> str:
    return f"{root.rstrip('/')}/{contract.database}/{contract.catalog_table}"


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's columns in order, cast to the declared types."""
    missing = [c for c in contract.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"{contract.name}: missing required columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in contract.columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_layer(spark: SparkSession, root: str, contract: TableContract,
               required: bool = True) -> DataFrame | None:
    """Read a layer table; a missing required table is an error, else None."""
    path = layer_path(root, contract)
    if not path_exists(spark, path):
        if required:
            raise FileNotFoundError(f"{contract.name} is missing at {path}")
        return None
    return spark.read.schema(contract.ddl()).parquet(path)


def read_written(spark: SparkSession, root: str, contract: TableContract) -> DataFrame:
    """Read a layer table with the columns and types its files carry.

    Declared columns come first, in their order, then any others.  A table
    without rows has no files to describe it and keeps its declared schema.
    """
    try:
        df = spark.read.option("mergeSchema", True).parquet(layer_path(root, contract))
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_layer(spark, root, contract)
    declared = [c for c in contract.column_names if c in df.columns]
    return df.select(*declared, *[c for c in df.columns if c not in declared])


def cluster_for_write(df: DataFrame, contract: TableContract) -> DataFrame:
    """Bring the rows of a table partition together, sorted by time.

    Without this every task writes one file into every date it holds, so the file
    count grows as tasks x dates. Adaptive execution splits a date larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over several tasks.
    """
    if not contract.partition_columns:
        return df
    return (df.hint("rebalance", *contract.partition_columns)
            .sortWithinPartitions(*contract.partition_columns, "timestamp_utc"))


def overwrite_layer(df: DataFrame, root: str, contract: TableContract) -> str:
    """Replace the whole table, clustered by partition and sorted by time inside each file."""
    path = layer_path(root, contract)
    (cluster_for_write(conform(df, contract), contract)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*contract.partition_columns).parquet(path))
    return path


def replace_partitions(df: DataFrame, root: str, contract: TableContract) -> None:
    """Rewrite the table partitions that ``df`` has rows for; the others stay."""
    (cluster_for_write(conform(df, contract), contract)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*contract.partition_columns).parquet(layer_path(root, contract)))


def in_partitions(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The table's rows whose partition value occurs in ``rows``.

    The values (dates, so a few thousand at most) become literals, which lets the
    scan skip all other partitions.
    """
    values = [r[0] for r in rows.select(column).distinct().collect()]
    known = F.col(column).isin([v for v in values if v is not None])
    return table.where(known | F.col(column).isNull() if None in values else known)


def upsert_layer(spark: SparkSession, updates: DataFrame, root: str, contract: TableContract,
                 key: list[str], newest_first: list, incoming_unique: bool = False,
                 is_stored: bool = False) -> DataFrame:
    """Merge ``updates`` into the table by ``key``; the first row by ``newest_first`` wins.

    Returns the rows written: the whole new content of every partition touched.

    With ``incoming_unique`` (the caller guarantees one update per key) a
    table's first write skips the merge window and its shuffle.  With ``is_stored``
    (the updates are read from storage, not computed) they aren't stored again.

    Only partitions that receive updates are read back, merged and rewritten.
    The merged rows are stored in the shared folder before the write, so
    the overwrite never reads the files it replaces, and a re-run with the
    same input writes the same rows.
    """
    path = layer_path(root, contract)
    incoming = conform(updates, contract)
    exists = path_exists(spark, path)
    if not is_stored:
        incoming = stored(incoming, "updates")  # read more than once
    merged = incoming.withColumn("_stored", F.lit(1))
    if incoming_unique and not exists:
        replace_partitions(incoming, root, contract)
        return incoming
    if exists:
        written = spark.read.schema(contract.ddl()).parquet(path)
        merged = merged.unionByName(in_partitions(written, incoming, contract.partition_columns[0])
                                    .select(*contract.column_names).withColumn("_stored", F.lit(2)))
    # Ties on the ordering go to the incoming row, so a re-run replaces nothing it should keep.
    w = Window.partitionBy(*key).orderBy(*newest_first, "_stored")
    winners = (merged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
               .drop("_rn", "_stored"))
    # The write below replaces files this plan reads; cut the lineage first.
    winners = stored(winners, "merged")
    replace_partitions(winners, root, contract)
    return winners
