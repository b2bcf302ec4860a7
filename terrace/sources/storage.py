"""Stored layer tables: path layout, writes that report their row count, and layouts.

Tables live under ``<root>/<layer>/<table>``. Parquet is the default format;
any format Spark can write by path (``delta`` where its package is installed)
is accepted through ``fmt``. A Parquet overwrite is not atomic and cannot
target the folder it reads from; jobs here always write a table from its
upstream layer, never from itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import md5

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terrace.session import shared_dir

DEFAULT_FORMAT = "parquet"

# The ten stored tables of a full refresh, in layer order.
LAYER_TABLES: tuple[tuple[str, str], ...] = (
    ("bronze", "stocks_raw"),
    ("bronze", "esg_raw"),
    ("bronze", "energy_raw"),
    ("silver", "stocks_clean"),
    ("silver", "esg_clean"),
    ("silver", "energy_clean"),
    ("gold", "stocks_moving_avg"),
    ("gold", "esg_sector_summary"),
    ("gold", "energy_trend_summary"),
    ("gold", "portfolio_risk_profile"),
)
LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Written:
    """Where a table was written and how many rows went in."""

    path: str
    row_count: int


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> Written:
    """Write ``df`` and return the row count, observed during the write itself.

    Counting with an ``Observation`` avoids the second full evaluation that a
    ``count()`` after the write would cost.
    """
    counted, obs = _counted(df, f"rows:{path}")
    writer = counted.write.format(fmt).mode(mode)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return Written(path, int(obs.get["rows"]))


def table_overwrite(df: DataFrame, root: str, layer: str, name: str, fmt: str = DEFAULT_FORMAT) -> Written:
    """Replace data and schema of a stored table; reruns are idempotent."""
    return write_table(df, table_path(root, layer, name), "overwrite", fmt)


def table_append(df: DataFrame, root: str, layer: str, name: str, fmt: str = DEFAULT_FORMAT) -> Written:
    """Append rows to a stored table, creating it when absent."""
    return write_table(df, table_path(root, layer, name), "append", fmt)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


def table_scan(spark: SparkSession, root: str, layer: str, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return read_table(spark, table_path(root, layer, name), fmt)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that owns it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself and needs no more."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of everything stored under ``path``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of a stored table (hidden and marker files excluded)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith(("_", ".")):
            out.append(p.toString())
    return out


def data_files_local(path: str) -> list[str]:
    """Data files under a local folder (hidden and marker files excluded)."""
    import os

    out = []
    for base, _dirs, files in os.walk(path.removeprefix("file:")):
        out += [os.path.join(base, f) for f in files if not f.startswith(("_", "."))]
    return sorted(out)


def partitioned_write(
    df: DataFrame, path: str, by: Sequence[str], fmt: str = DEFAULT_FORMAT, cluster_by: Sequence[str] = ()
) -> Written:
    """Write one folder per value of ``by`` so filters on it skip whole folders.

    Rows are range-partitioned on ``by`` and then ``cluster_by`` before the
    write: each task holds a contiguous slice, so it writes into one or two
    folders, a large folder value (a busy year) is split over several tasks,
    and files come out sorted by ``cluster_by`` for min/max skipping inside a
    folder. Null values land in Spark's default null partition.
    """
    keys = [*by, *cluster_by]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return write_table(laid_out, path, "overwrite", fmt, partition_by=by)


def read_partitioned(spark: SparkSession, path: str, schema, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a partitioned table with its declared schema and column order.

    Partition values come from folder names; the declared schema keeps their
    types (a null year stays a null int) and the original column order.
    """
    return spark.read.format(fmt).schema(schema).load(path).select(*[f.name for f in schema.fields])


def compact_table(spark: SparkSession, src: str, dst: str, n_files: int, fmt: str = DEFAULT_FORMAT) -> Written:
    """Rewrite the table at ``src`` into at most ``n_files`` files at ``dst``; ``src`` is untouched.

    ``coalesce`` merges input partitions without a shuffle, so the rewrite is
    one pass over the data; the row multiset is unchanged.
    """
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction writes to a new location")
    return write_table(read_table(spark, src, fmt).coalesce(n_files), dst, "overwrite", fmt)


def _interleave_bits(cols: Sequence[Column], bits: int) -> Column:
    """Morton (Z-order) key of several small non-negative integer columns."""
    key = F.lit(0).cast("long")
    n = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(c, b).bitwiseAND(1).cast("long")
            key = key.bitwiseOR(F.shiftleft(bit, b * n + i))
    return key


def order_preserving_ordinal(df: DataFrame, c: str) -> Column:
    """A double that sorts like the date, time or number column ``c``; missing values come first."""
    dtype = dict(df.dtypes)[c]
    if dtype == "date":
        value = F.unix_date(F.col(c))
    elif dtype == "timestamp":
        value = F.unix_micros(F.col(c))
    else:
        value = F.col(c)
    return F.coalesce(value.cast("double"), F.lit(-1e300))


def _with_text_bucket(df: DataFrame, c: str, name: str, buckets: int) -> tuple[DataFrame, int]:
    """``df`` with the bucket of text column ``c``, and the number of buckets found.

    The distinct texts are sorted as a whole into ranges, and a text's range is its bucket.
    """
    shared_dir(df.sparkSession)
    texts = df.select(F.col(c).alias(f"{name}t")).where(F.col(c).isNotNull()).distinct()
    ranges = texts.repartitionByRange(buckets, f"{name}t").withColumn(name, F.spark_partition_id()).checkpoint()
    found = (ranges.agg(F.max(name)).first()[0] or 0) + 1
    keyed = df.join(ranges, F.col(c) == F.col(f"{name}t"), "left").drop(f"{name}t")
    return keyed.withColumn(name, F.coalesce(name, F.lit(0))), found


def zorder_key(
    df: DataFrame, cols: Sequence[str], bits: int = 8
) -> tuple[DataFrame, Column, list[str]]:
    """``df`` with helper columns, its Z-order key over ``cols``, and the helper names.

    Each column is cut into at most ``2**bits`` buckets and the bucket bits are
    interleaved. Texts are cut into ranges of distinct values. Other columns are cut at
    approximate quantiles of the whole column: at most ``2**bits - 1`` numbers per column
    reach the driver whatever the table size.
    """
    from pyspark.ml.feature import Bucketizer

    buckets = 1 << bits
    names = [f"__z{i}" for i in range(len(cols))]
    types = dict(df.dtypes)
    numeric = [(c, n) for c, n in zip(cols, names) if types[c] != "string"]
    bounds = {}
    if numeric:
        ordinals = df.select([order_preserving_ordinal(df, c).alias(n) for c, n in numeric])
        quantiles = ordinals.approxQuantile([n for _, n in numeric], [i / buckets for i in range(1, buckets)], 0.001)
        bounds = {n: q for (_, n), q in zip(numeric, quantiles)}
    keyed, bucket_cols, helpers = df, [], []
    for c, n in zip(cols, names):
        if n in bounds:
            splits = [float("-inf")] + sorted(set(bounds[n]) or {0.0}) + [float("inf")]
            keyed = keyed.withColumn(f"{n}v", order_preserving_ordinal(df, c))
            keyed = Bucketizer(splits=splits, inputCol=f"{n}v", outputCol=n, handleInvalid="keep").transform(keyed)
            found = len(splits) - 1
            helpers.append(f"{n}v")
        else:
            keyed, found = _with_text_bucket(keyed, c, n, buckets)
        helpers.append(n)
        # spread the buckets actually found (few for a column with few values) over all bits,
        # so every column weighs the same in the interleaved key
        bucket_cols.append(F.floor(F.col(n) * buckets / found).cast("int"))
    return keyed, _interleave_bits(bucket_cols, bits), helpers


def zorder_write(
    df: DataFrame, path: str, cols: Sequence[str], n_files: int | None = None, fmt: str = DEFAULT_FORMAT
) -> Written:
    """Cluster rows on several columns jointly so a filter on any of them skips most files.

    Rows are range-partitioned on a Z-order key and sorted by it inside each
    file, so each file covers a compact box of the column space and Parquet's
    per-file min and max statistics can prune files on each column.

    The buckets of each column and the bounds of the files all need a pass over
    the rows, so ``df`` is computed once and kept on the executors' disks until
    the table is written.
    """
    kept = df.storageLevel != StorageLevel.NONE
    rows = df if kept else df.persist(StorageLevel.DISK_ONLY)
    try:
        keyed, key, helpers = zorder_key(rows, cols)
        parts = n_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        clustered = (
            keyed.withColumn("__zkey", key)
            .repartitionByRange(parts, "__zkey")
            .sortWithinPartitions("__zkey")
            .select(*df.columns)
        )
        return write_table(clustered, path, "overwrite", fmt)
    finally:
        if not kept:
            rows.unpersist()


def _create_layer_database(spark: SparkSession, root: str, layer: str) -> None:
    db_location = f"{root.rstrip('/')}/_catalog/{layer}.db".replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{db_location}'")


def bucketed_overwrite(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    by: str,
    sort_by: Sequence[str] = (),
    buckets: int | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> tuple[Written, str]:
    """Store ``df`` at its layer path as a catalog table bucketed (and sorted) on ``by``.

    Jobs that read it through the catalog and group or window by ``by`` get
    rows already clustered per bucket, so Spark plans no shuffle for them.
    ``buckets`` defaults to the session's shuffle width, which matches the
    hash partitioning a window on ``by`` leaves behind, so each writing task
    produces one file per bucket it holds. Returns the write and a table name that
    belongs to this root alone, so jobs on other roots cannot repoint it; the plain
    ``<layer>.<name>`` shows the root written last.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _create_layer_database(spark, root, layer)
    plain, table = f"`{layer}`.`{name}`", f"`{layer}`.`{name}_{md5(root.rstrip('/').encode()).hexdigest()[:12]}`"
    counted, obs = _counted(df, f"rows:{layer}.{name}")
    writer = counted.write.format(fmt).mode("overwrite").bucketBy(n, by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    path = table_path(root, layer, name)
    writer.option("path", path).saveAsTable(table)
    location = path.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {plain}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {plain} LIKE {table} LOCATION '{location}'")
    return Written(path, int(obs.get["rows"])), table


def register_layers(
    spark: SparkSession, root: str, tables: Sequence[tuple[str, str]] = LAYER_TABLES, fmt: str = DEFAULT_FORMAT
) -> list[tuple[str, str]]:
    """Expose stored tables to SQL as ``<layer>.<table>``, pointing at the stored files.

    Databases are created when absent and each table is (re)declared over its
    location, so rerunning is harmless and nothing is copied.
    """
    registered = []
    for layer, name in tables:
        _create_layer_database(spark, root, layer)
        spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
        location = table_path(root, layer, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE `{layer}`.`{name}` USING {fmt} LOCATION '{location}'")
        registered.append((layer, name))
    return registered
