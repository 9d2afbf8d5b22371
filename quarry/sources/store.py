"""Writing tables: plain, partitioned, replaced in place, and day-partition overwrites."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cluster_for_write(df: DataFrame, partition_by: list[str], spread: str | None = None) -> DataFrame:
    """Range-partition rows by the table's partition columns (then ``spread``) before a
    partitioned write. Each task then holds a contiguous range of partition values, so
    the output has about one file per partition value plus one per task instead of one
    per task and value; a very large partition value still spans several tasks because
    ``spread`` splits it."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [*partition_by, *([spread] if spread else [])]
    return df.repartitionByRange(n, *cols)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", clustered: bool = False) -> None:
    """Write ``df`` as Parquet. With ``clustered``, the rows of a partition of the table are
    brought together first, so that it gets few files; large ones are split over several tasks.
    Unlike ranges, this needs no sample of ``df``, which would compute it twice."""
    if partition_by and clustered:
        df = df.hint("rebalance", *map(F.col, partition_by))
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs open it, if it is on a local or mounted disk; None for other storage."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _csv_files(root: str, header: str):
    """Write rows (folder, line), sorted by folder, into one file for each folder and task. A file
    gets its name once it is whole, so a repeated task replaces it by the same rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.csv"
        open_folder, out = None, None

        def finish() -> None:
            if out:
                out.close()
                os.replace(out.name, f"{open_folder}/{name}")

        for batch in batches:
            for folder, rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), lambda row: f"{root}/{row[0]}"):
                if folder != open_folder:
                    finish()
                    os.makedirs(folder, exist_ok=True)
                    open_folder, out = folder, open(f"{folder}/.{name}-{task.taskAttemptId()}", "w", encoding="utf-8", newline="")
                    out.write(f"{header}\n")
                out.writelines(f"{line}\n" for _, line in rows)
        finish()
        yield from ()
    return run


def write_csv_folders(df: DataFrame, path: str, by: str, spread: str, **options: str) -> None:
    """CSV with a header, one folder for each value of the integer column ``by``; a very large
    folder is written by several tasks, split by ``spread``.

    Made for very many small folders. On a local or mounted disk, Spark's own writer starts two
    programs for each file to set its permissions, which takes far longer than writing it. So
    tasks create the files there themselves, in a folder that gets its name when all are written."""
    spark = df.sparkSession
    rows = cluster_for_write(df, [by], spread)
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    root = _mounted(spark, staging)
    if root is None:
        rows.write.mode("errorifexists").options(header="true", **options).partitionBy(by).csv(path)
        return
    if path_exists(spark, path):
        raise FileExistsError(path)
    columns = [c for c in df.columns if c != by]
    folder = F.concat(F.lit(f"{by}="), F.coalesce(F.col(by).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    lines = rows.select(folder.alias("folder"), F.to_csv(F.struct(*columns), options).alias("line")).sortWithinPartitions("folder")
    lines.mapInArrow(_csv_files(root, ",".join(columns)), "folder string").write.format("noop").mode("overwrite").save()
    jvm = spark.sparkContext._jvm
    made, final = (jvm.org.apache.hadoop.fs.Path(p) for p in (staging, path))
    files = made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.create(jvm.org.apache.hadoop.fs.Path(made, "_SUCCESS")).close()
    if not files.rename(made, final):
        raise OSError(f"cannot rename {staging} to {path}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint folder and
    return a DataFrame reading it. Used where a plan reads one intermediate result
    twice: one job writes it (unlike ``checkpoint()``, which computes its input a
    second time to save it), and the lineage is cut for recovery."""
    from quarry.session import output_path
    spark = df.sparkSession
    path = output_path(spark, f"stage-{label}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run."""
    _fs_delete(spark, path)


def _fs_delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replace_table(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, which may itself read ``path``.

    ``df`` is first written to a staging folder next to the table (Spark cannot
    overwrite a path it is reading), then copied over the table; the staging folder,
    made by this call, is removed afterwards.
    """
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    write_table(df, staging, partition_by)
    write_table(spark.read.parquet(staging), path, partition_by, mode="overwrite")
    _fs_delete(spark, staging)
    return spark.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], spread: str | None = None) -> None:
    """Replace only the partitions present in ``df``; all other partitions of the table
    keep their files untouched (dynamic partition overwrite)."""
    if spread:
        df = cluster_for_write(df, partition_by, spread)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by).parquet(path)


class Workspace:
    """Intermediate tables of one job, below the shared checkpoint folder.

    ``keep`` computes a DataFrame once and returns a reader of the written table, which
    cuts the lineage, so a lost executor costs a re-read and not a re-computation.
    ``result`` writes the job's own output. Leaving the ``with`` block removes every
    intermediate table; only the result stays.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        from quarry.session import output_path
        self.spark = spark
        self._root = output_path(spark, f"work-{job}")
        self._result = output_path(spark, job)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        _fs_delete(self.spark, self._root)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._root}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        df.write.parquet(self._result)
        return self.spark.read.schema(df.schema).parquet(self._result)


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the one that readers of the tables below ``root`` see.

    A version is a folder with all tables of one load. Publishing adds one small table that
    names it, which appears at once or not at all; earlier versions stay as they are."""
    number = spark.read.parquet(f"{root}/published").agg(F.max("number")).first()[0] if path_exists(spark, f"{root}/published") else 0
    spark.range(1).select(F.lit(version).alias("version")).coalesce(1).write.mode("errorifexists").parquet(f"{root}/published/number={number + 1}")


def published(spark: SparkSession, root: str) -> str | None:
    """The version published last, None before the first."""
    if not path_exists(spark, f"{root}/published"):
        return None
    return spark.read.parquet(f"{root}/published").agg(F.max_by("version", "number")).first()[0]
