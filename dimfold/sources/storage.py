"""Writing and reading job state on plain Parquet.

Three layouts, all safe to repeat:

* period tables (``write_periods``): one folder per period value; a write
  replaces exactly the periods it carries (dynamic partition overwrite), so a
  rerun of a period gives the same partition.  A single period
  (``write_period``) is staged, checked and then swapped in; what it replaces
  stays beside it under a hidden name.
* versioned tables (``write_version``): each upsert writes a new, complete
  version folder next to the one it read, so the input is never overwritten
  while it is being read.  Readers take the newest committed version.  A
  large table is versioned per slice (one folder per month and metric for
  the monthly arrays), so an upsert rewrites only the slice it touches.
* changelogs (``write_changelog_batch``): a streaming sink writes each
  micro-batch into its own folder, replacing it on replay, and readers keep
  the latest row per key.  Now and then older batches are folded into one.

Nothing stored by an earlier run is ever deleted; ``superseded_folders`` lists
what no reader needs any more.
"""

from __future__ import annotations

import contextlib
import functools
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "version="
_CHANGE_MARK = "-changed-"
_BATCH_COLUMN = "batch_id"
_FOLDED = "_folded-"
_COMPRESSION = "zstd"  # snapshots repeat themselves; this takes about half the space of the default


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _stage(df: DataFrame, path: str, check: Callable[[DataFrame], None] | None) -> str:
    """Write ``df`` to a hidden folder under ``path`` and check what was written."""
    spark = df.sparkSession
    staged = f"{path}/_staged-{uuid.uuid4().hex}"
    try:
        df.write.parquet(staged, compression=_COMPRESSION)
        if check is not None:
            check(spark.read.schema(df.schema).parquet(staged))
    except Exception:
        fs, folder = _fs(spark, staged)
        fs.delete(folder, True)  # written by this call, and of no use to anyone
        raise
    return staged


def _publish(spark: SparkSession, staged: str, path: str, name: str) -> None:
    """Give a staged folder its name; a folder that has it is kept as ``_replaced-...``."""
    fs, target = _fs(spark, f"{path}/{name}")
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(target) and not fs.rename(target, make(f"{path}/_replaced-{uuid.uuid4().hex}-{name.replace('=', '-')}")):
        raise OSError(f"cannot set {path}/{name} aside")
    if not fs.rename(make(staged), target):
        raise OSError(f"cannot publish {path}/{name}")


# ---------------------------------------------------------------- period tables


def partitions_for(spark: SparkSession, rows: int, per_partition: int) -> int:
    """One partition for so many rows; while they are few, up to ten times as many, to keep all cores busy."""
    return max(1, -(-rows // per_partition), min(spark.sparkContext.defaultParallelism, -(-10 * rows // per_partition)))


def write_periods(df: DataFrame, path: str, period_cols: Sequence[str], sort_within: Sequence[str] = (), rebalance: bool = True) -> None:
    """Replace the partitions present in ``df`` and leave all others alone.

    Rows are rebalanced by the period columns (each task writes few period
    folders, and adaptive execution splits a large period over several tasks
    instead of sending a whole period to one writer), then sorted within
    partitions (never globally) for compression.

    With ``rebalance=False`` each task writes a file of its own to every period it
    holds.  That suits snapshots, which repeat an entity in period after period:
    they are made from a much smaller table, divided by entity (``partitions_for``),
    and then never shuffled.
    """
    out = df.hint("rebalance", *period_cols) if rebalance else df
    if sort_within:
        # the period first, as the writer asks for, or it would sort again
        out = out.sortWithinPartitions(*period_cols, *sort_within)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*period_cols)
        .parquet(path, compression=_COMPRESSION)
    )


def write_period(df: DataFrame, path: str, period_col: str, value, sort_within: Sequence[str] = (),
                 check: Callable[[DataFrame], None] | None = None) -> None:
    """Replace one period folder, even when ``df`` is empty.

    ``check`` gets the staged rows (without the period column) and raises to
    keep the stored period as it is.
    """
    path = path.rstrip("/")
    out = df.drop(period_col)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    _publish(df.sparkSession, _stage(out, path, check), path, f"{period_col}={value}")


def write_split_period(df: DataFrame, paths: dict[bool, str], split_col: str, period_col: str, value) -> None:
    """Compute ``df`` once and replace one period in two tables: rows with a true ``split_col`` go to one, all others to the other."""
    spark = df.sparkSession
    whole = f"{paths[True].rstrip('/')}/_staged-{uuid.uuid4().hex}"
    df.withColumn(split_col, F.coalesce(split_col, F.lit(False))).write.partitionBy(split_col).parquet(whole)
    for side, path in paths.items():
        path, part = path.rstrip("/"), f"{whole}/{split_col}={str(side).lower()}"
        if path_exists(spark, part):
            fs, folder = _fs(spark, path)
            fs.mkdirs(folder)
            _publish(spark, part, path, f"{period_col}={value}")
        else:
            write_period(df.drop(split_col).limit(0), path, period_col, value)
    fs, folder = _fs(spark, whole)
    fs.delete(folder, True)  # the folder staged above, now empty


@contextlib.contextmanager
def by_period(df: DataFrame, path: str, period_col: str):
    """Store ``df`` by period while the ``with`` block runs, for jobs that read it period by period.

    Gives the periods (as text, in order) and a function that reads the rows of one,
    none if it isn't among them.
    """
    spark = df.sparkSession
    schema = df.drop(period_col).schema
    folder = f"{path.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    try:
        write_periods(df, folder, [period_col])
        periods = stored_periods(spark, folder, period_col)
        yield periods, lambda p: (
            spark.read.schema(schema).parquet(f"{folder}/{period_col}={p}") if str(p) in periods else spark.createDataFrame([], schema))
    finally:
        fs, staged = _fs(spark, folder)
        fs.delete(staged, True)  # written above, for this block only


def stored_periods(spark: SparkSession, path: str, period_col: str) -> list[str]:
    """Period values that are completely written under ``path`` (as text).

    A folder without a committed file, as a killed write leaves it, does not count.
    """
    prefix = f"{period_col}="
    return sorted(
        n[len(prefix):] for n in list_children(spark, path)
        if n.startswith(prefix) and any(c == "_SUCCESS" or c.startswith("part-") for c in list_children(spark, f"{path}/{n}"))
    )


def read_previous(spark: SparkSession, path: str, schema: T.StructType, period_col: str, value, first: bool) -> DataFrame:
    """The stored period that a job builds on, or no rows if the caller says that there is none (``first``).

    Raises if the period is missing, since going on without it would lose its history.
    """
    if first:
        return spark.createDataFrame([], schema)
    if str(value) not in stored_periods(spark, path, period_col):
        raise LookupError(f"{path} holds no {period_col}={value}; run that period first, or pass first=True to start here")
    return read_periods(spark, path, schema, period_col, [value])


def read_periods(spark: SparkSession, path: str, schema: T.StructType, period_col: str, values: Iterable | None = None) -> DataFrame:
    """Read a period table with its schema; a period filter prunes folders."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if values is not None:
        df = df.where(F.col(period_col).isin(list(values)))
    return df


# ------------------------------------------------------------- versioned tables


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """(number, changed part or '', folder) of every committed version, in order."""
    out = []
    for name in list_children(spark, path):
        if name.startswith(_VERSION_PREFIX) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            number, _, part = name[len(_VERSION_PREFIX):].partition(_CHANGE_MARK)
            out.append((int(number), part, f"{path}/{name}"))
    return sorted(out)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions, complete ones and changes."""
    return [number for number, _, _ in _versions(spark, path)]


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The newest complete version, up to ``version`` if given; an empty frame if none."""
    complete = [folder for number, part, folder in _versions(spark, path) if not part and (version is None or number <= version)]
    return spark.read.schema(schema).parquet(complete[-1]) if complete else spark.createDataFrame([], schema)


def changes(spark: SparkSession, path: str, version: int | None = None) -> dict[str, str]:
    """Changed part -> folder of its newest change since the newest complete version (both up to ``version`` if given)."""
    found: dict[str, str] = {}
    for number, part, folder in _versions(spark, path):
        if version is None or number <= version:
            found = {**found, part: folder} if part else {}
    return found


def write_version(df: DataFrame, path: str, version: int, check: Callable[[DataFrame], None] | None = None) -> None:
    """Write a complete new version once ``check`` (if given) accepts the staged rows."""
    _publish(df.sparkSession, _stage(df, path, check), path, f"{_VERSION_PREFIX}{version}")


def write_change(df: DataFrame, path: str, version: int, part: str, check: Callable[[DataFrame], None] | None = None) -> None:
    """Write a version that holds only the new rows of one part of the table."""
    _publish(df.sparkSession, _stage(df, path, check), path, f"{_VERSION_PREFIX}{version}{_CHANGE_MARK}{part}")


def superseded_folders(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders anywhere under ``path`` that no reader needs, for a clean-up outside this library.

    These are replaced periods, stages that a killed run left behind, versions older than
    the newest ``keep`` complete ones, changes that these contain, and folded batches.  No
    job may be writing below ``path`` meanwhile, as its stage would be listed too.
    """
    versions = _versions(spark, path)
    complete = [number for number, part, _ in versions if not part]
    oldest = complete[-keep] if len(complete) >= keep else 0
    out = [folder for number, _, folder in versions if number < oldest]
    names = list_children(spark, path)
    folded, _ = _batches(spark, path)
    for name in names:
        old = name.startswith((_FOLDED, f"{_BATCH_COLUMN}=")) and int(name.replace("=", "-").rsplit("-", 1)[1]) <= folded and name != f"{_FOLDED}{folded}"
        if old or name.startswith(("_replaced-", "_staged-")):
            out.append(f"{path}/{name}")
        elif "." not in name and not name.startswith(("_", _VERSION_PREFIX, _BATCH_COLUMN)):
            out += superseded_folders(spark, f"{path}/{name}", keep)
    return sorted(out)


# ------------------------------------------------------------------ changelogs


def write_changelog_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch of changed rows; replaying the batch replaces it."""
    batch.write.mode("overwrite").parquet(f"{path}/{_BATCH_COLUMN}={batch_id}")


def _batches(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The last batch that the newest folded state contains (-1 if none), and the batches after it."""
    names = list_children(spark, path)
    folded = [int(n[len(_FOLDED):]) for n in names if n.startswith(_FOLDED) and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    last = max(folded, default=-1)
    return last, sorted(b for n in names if n.startswith(f"{_BATCH_COLUMN}=") and (b := int(n.split("=")[1])) > last)


def read_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """Latest row per key over all written batches (up to one of them, if given).

    An aggregate, not a window: each task keeps one row of a key before the shuffle.
    """
    last, batches = _batches(spark, path)
    parts = [spark.read.schema(schema).parquet(f"{path}/{_FOLDED}{last}").withColumn(_BATCH_COLUMN, F.lit(last).cast("long"))] if last >= 0 else []
    batches = [b for b in batches if upto is None or b <= upto]
    if batches:
        full = T.StructType(list(schema.fields) + [T.StructField(_BATCH_COLUMN, T.LongType())])
        parts.append(spark.read.schema(full).option("basePath", path).parquet(*(f"{path}/{_BATCH_COLUMN}={b}" for b in batches)))
    if not parts:
        return spark.createDataFrame([], schema)
    others = [c for c in schema.names if c not in keys]
    latest = functools.reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.max_by(F.struct(F.lit(1).alias("_"), *others), _BATCH_COLUMN).alias("_row"))
    return latest.select(*(F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.names))


def fold_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], after: int = 50) -> None:
    """Once more than ``after`` batches wait, store the latest rows up to the last but one as the state that later reads start from.

    The last batch stays out, since a restarted stream may write it again.
    """
    _, batches = _batches(spark, path)
    if len(batches) > after:
        upto = batches[-2]
        _publish(spark, _stage(read_changelog(spark, path, schema, keys, upto), path, None), path, f"{_FOLDED}{upto}")
