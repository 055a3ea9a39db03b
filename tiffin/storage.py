"""Where jobs keep their intermediate and published data.

On a cluster every worker must see the same files, so scratch data lives
under the shared folder named by ``spark.checkpoint.dir``. The folder is
read from the session; nothing here falls back to a machine-local path.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_made: set[str] = set()  # parts of batches that this process wrote and may remove


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write data"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tiffin/{job}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder of a stored table that later runs replace or add to."""
    return f"{shared_root(spark)}/tiffin/tables/{name}"


def _add_version(spark: SparkSession, table: str, path: str, note: str | None = None) -> None:
    """Name a complete folder in the table's list of versions; only then do readers see it."""
    version = spark.range(1).select(
        F.lit(time.time_ns()).alias("stored_at"), F.lit(path).alias("path"), F.lit(note).cast("string").alias("note")
    )
    version.coalesce(1).write.mode("append").parquet(f"{table}/versions")


def stored_versions(spark: SparkSession, table: str) -> list[Row]:
    """Path and note of every complete version of a stored table, oldest first; empty before the first."""
    try:
        return spark.read.parquet(f"{table}/versions").orderBy("stored_at").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def replace_stored(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the content of a stored table and return the stored rows.

    Each call writes a new folder and then names it in the table's list of
    versions. A crash in between leaves the old content in place, and readers
    of an older version keep their files.
    """
    spark = df.sparkSession
    path = f"{table}/data/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _add_version(spark, table, path)
    return spark.read.parquet(path)


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The newest content of a table written by ``replace_stored``."""
    return spark.read.parquet(stored_versions(spark, table)[-1].path)


def add_batch(parts: dict[str, DataFrame | Callable[[str], DataFrame]], table: str, note: str | None = None) -> str:
    """Add one version of several named parts to a table; readers see all parts or none.

    A part after the first may be a function of the version's folder, to read the parts before it.
    ``note`` may say what the version covers. Returns its folder.
    """
    path = f"{table}/data/{uuid.uuid4().hex}"
    for name, part in parts.items():
        df = part if isinstance(part, DataFrame) else part(path)
        df.write.parquet(f"{path}/{name}")
        _made.add(f"{path}/{name}")
    _add_version(next(iter(parts.values())).sparkSession, table, path, note)
    return path


def read_batches(spark: SparkSession, table: str, part: str) -> DataFrame | None:
    """One part of every batch that ``add_batch`` completed, or None before the first."""
    versions = stored_versions(spark, table)
    return spark.read.parquet(*(f"{v.path}/{part}" for v in versions)) if versions else None


def _on_disk(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), there


@contextmanager
def reading(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """The rows of a stored folder, which ``remove_made`` spares until the block ends."""
    files, mark = _on_disk(spark, f"{folder}/_readers/{uuid.uuid4().hex}")
    files.create(mark).close()
    try:
        yield spark.read.parquet(folder)
    finally:
        files.delete(mark, False)


def remove_made(spark: SparkSession, folder: str) -> bool:
    """Remove a part of a batch that this process wrote, unless somebody reads it; says whether it is gone."""
    if folder not in _made:
        return False
    files, readers = _on_disk(spark, f"{folder}/_readers")
    if files.exists(readers) and files.listStatus(readers):
        return False
    _made.discard(folder)
    return files.delete(readers.getParent(), True)


@contextmanager
def put_in_place(df: DataFrame, target: str) -> Iterator[tuple[DataFrame, Callable[[], None]]]:
    """Write ``df`` beside ``target``, and give that copy and a function that makes it the target.

    ``spark.read.parquet(target)`` then gives exactly the new rows. What stood
    there is renamed, to ``target`` with ``.replaced-`` and a number, and is
    yours to delete. A crash before the switch leaves the old rows in place;
    between its two renames, both copies lie beside the target, whole.
    A copy that isn't put in place is removed again.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex
    staged = f"{target}.new-{mark}"
    df.write.parquet(staged)
    files, new = _on_disk(spark, staged)
    place = _on_disk(spark, target)[1]

    def switch() -> None:
        if files.exists(place) and not files.rename(place, place.suffix(f".replaced-{time.time_ns()}")):
            raise OSError(f"could not rename {target}")
        if not files.rename(new, place):
            raise OSError(f"could not rename {staged} to {target}")
        spark.catalog.refreshByPath(target)

    try:
        yield spark.read.parquet(staged), switch
    finally:
        if files.exists(new):
            files.delete(new, True)


def snapshot(df: DataFrame) -> DataFrame:
    """Freeze a DataFrame into the shared folder as Parquet and cut its lineage.

    Later actions read the written files, so they all see the same rows even
    if executors are lost and tasks rerun. Parquet keeps the copy columnar:
    readers prune columns and push filters into it, and Spark knows its size.
    The files are removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'snapshots')}"
    df.write.parquet(path)
    files, copy = _on_disk(spark, path)
    files.deleteOnExit(copy)
    return spark.read.parquet(path)
