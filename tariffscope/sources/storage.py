"""Where jobs write their tables, and how a table is replaced safely.

Jobs that write (bills, ingested feeds, report tables) take an ``out_dir``.
When none is given they write under the session's checkpoint directory
(``spark.checkpoint.dir``), the shared folder the cluster names for durable
intermediate data, in a sub-folder named after the job
and a short digest of the input folder, so runs over different inputs never
overwrite each other.  A session in local mode that names none uses its warehouse
directory (``spark.sql.warehouse.dir``) instead.

Parquet folders cannot be overwritten while the same job reads them, so a
merge (read old table, combine, write new table) first writes the combined
rows beside the table, then over it, and removes the copy only when that is done.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, or None when the session names none."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder for job output: the checkpoint directory, else in local mode the warehouse."""
    root = checkpoint_root(spark)
    if root is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root or spark.conf.get("spark.sql.warehouse.dir")


def job_dir(spark: SparkSession, job: str, base_dir: str, out_dir: str | None = None) -> str:
    """Output folder of ``job`` over the inputs in ``base_dir``."""
    if out_dir is not None:
        return out_dir
    # A path with a scheme (hdfs://, s3a://) is absolute as it stands.
    source = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark).rstrip('/')}/tariffscope/{job}/{digest}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table (``_SUCCESS`` or data files)."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs_path(spark, path)
    return any(
        not st.getPath().getName().startswith(("_", ".")) or st.getPath().getName() == "_SUCCESS"
        for st in fs.listStatus(hpath)
    )


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging copies only)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def staging_path(path: str) -> str:
    """Where the next version of the table at ``path`` is written first.

    The leading dot hides it from readers of the folder around it.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.next-{name}"


def restore_table(spark: SparkSession, path: str) -> None:
    """Finish a replacement that an earlier run stopped in: its complete copy is written over the table.

    The copy stays, since an earlier run made it.  A mark in the table, named for the time the
    copy was finished, says that it has been used, so that later calls leave the table and what was
    added to it alone.  The next replacement writes a new copy and a table without the mark.
    """
    staging = staging_path(path)
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        return
    fs, done = _fs_path(spark, f"{staging}/_SUCCESS")
    mark = f"{path.rstrip('/')}/_restored-{fs.getFileStatus(done).getModificationTime()}"
    if not path_exists(spark, mark):
        spark.read.parquet(staging).write.mode("overwrite").parquet(path)
        fs.createNewFile(_fs_path(spark, mark)[1])


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``, which may read ``path`` itself.

    The rows are first written beside the table and then over it.  A stop before the first write is complete
    leaves the table as it was.  A stop after it leaves the complete copy,
    from which ``restore_table`` finishes the replacement.
    """
    spark, staging = df.sparkSession, staging_path(path)
    df.write.mode("overwrite").parquet(staging)
    spark.read.schema(df.schema).parquet(staging).write.mode("overwrite").parquet(path)
    remove_own_path(spark, staging)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> DataFrame:
    """Write ``df`` to ``path`` with the writer's ``options`` and return the written table read back."""
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
