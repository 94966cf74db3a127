"""Materialising intermediates and publishing result tables.

``materialize`` cuts lineage by writing an intermediate as Parquet into the
session's shared checkpoint folder and reading it back, so an intermediate
read by several branches of one plan is computed once, and survives the loss
of the executors that made it.

``publish`` writes a result table exactly once per input version.  The
target is ``<root>/<name>/v=<version>/``; a rerun on the same input finds the
committed folder and writes nothing, and an interrupted attempt leaves only an
uncommitted folder that readers ignore.  Published tables are never deleted.

``written`` is ``materialize`` for an intermediate that has served once the next
ones are written: its files go at the end of the ``with`` block.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import work_dir


def materialize(df: DataFrame, label: str = "intermediate") -> DataFrame:
    """Compute ``df`` once into a fresh folder under the shared work folder and read it back."""
    spark = df.sparkSession
    target = f"{work_dir(spark)}/materialized/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


@contextmanager
def written(df: DataFrame, label: str = "intermediate") -> Iterator[DataFrame]:
    """``df`` written and read back for the length of a ``with`` block.

    What is derived from it must be written within the block.
    """
    spark = df.sparkSession
    target = f"{work_dir(spark)}/materialized/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    try:
        yield spark.read.parquet(target)
    finally:
        fs, p, _ = _fs(spark, target)
        fs.delete(p, True)  # made above, by this call


def row_places(df: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` and a column that tells its rows apart, the same each time they are read.

    Rows of Parquet files are known by their file and their place in it; anything
    else is written first.
    """
    plan = df._jdf.queryExecution().analyzed()
    if plan.getClass().getSimpleName() != "LogicalRelation" or "parquet" not in plan.relation().toString().lower():
        df = materialize(df, "rows")
    return df, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def csv_twin(path: str) -> str:
    """Where the same table lies as headered CSV."""
    return path.removesuffix(".parquet") + ".csv"


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


@lru_cache(maxsize=1)
def code_version() -> str:
    """A fingerprint of this package's source, so that results of older code are never taken for new ones."""
    h = hashlib.sha256()
    package = resources.files("touchline")
    for part in ("functions", "operators", "plans", "sources", "streaming"):
        for f in sorted(package.joinpath(part).iterdir(), key=lambda f: f.name):
            if f.name.endswith((".py", ".sql")):
                h.update(f.name.encode() + f.read_bytes())
    return h.hexdigest()


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A short fingerprint of the input files (path, length, modification time) and of the code."""
    h = hashlib.sha256(code_version().encode())
    for path in sorted(paths):
        fs, p, _ = _fs(spark, path)
        if not fs.exists(p):
            fs, p, _ = _fs(spark, csv_twin(path))
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def committed_path(spark: SparkSession, root: str, name: str, version: str,
                   marker: str = "_SUCCESS") -> str | None:
    """The committed attempt folder of ``name`` at ``version``, if any."""
    for attempt in list_dirs(spark, f"{root}/{name}/v={version}"):
        if path_exists(spark, f"{attempt}/{marker}"):
            return attempt
    return None


def publish(df: DataFrame, root: str, name: str, version: str, fmt: str = "parquet",
            partition_by: list[str] | None = None, **options: str) -> str:
    """Write ``df`` as table ``name`` for input ``version`` unless already committed.

    Returns the folder holding the committed table.
    """
    spark = df.sparkSession
    done = committed_path(spark, root, name, version)
    if done:
        return done
    target = f"{root}/{name}/v={version}/attempt={uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt).options(**options).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return committed_path(spark, root, name, version)


def read_published(spark: SparkSession, root: str, name: str, version: str, fmt: str = "parquet",
                   **options: str) -> DataFrame:
    path = committed_path(spark, root, name, version)
    if path is None:
        raise FileNotFoundError(f"table {name} has no committed version {version} under {root}")
    return spark.read.format(fmt).options(**options).load(path)


def written_once(spark: SparkSession, root: str, name: str, version: str, make: Callable[[], DataFrame],
                 partition_by: list[str] | None = None) -> DataFrame:
    """Table ``name`` for an input version; ``make`` is only called, and its result written, if nobody has yet."""
    if committed_path(spark, root, name, version) is None:
        publish(make(), root, name, version, partition_by=partition_by)
    return read_published(spark, root, name, version)
