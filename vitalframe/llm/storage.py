"""Intermediate tables and files in the folder that every machine of the cluster shares."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no more than the stage it was running, and later plans
    know the real size of the table.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``saved`` whose tables are removed at the end of the block, when nothing reads them any more."""
    paths = []

    def save(df: DataFrame, name: str) -> DataFrame:
        paths.append(work_dir(spark, name))
        df.write.parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield save
    finally:
        for path in paths:
            store, folder = open_store(path)
            if store.get_file_info(folder).type == fs.FileType.Directory:
                store.delete_dir(folder)


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` as ``text`` and ``row``, which holds all other columns, so that new columns can't clash with theirs."""
    return docs.select("text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of what ``set_apart`` returned."""
    return docs.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (a path or a URI) and the folder's path inside it.

    Local files are mapped into memory when they are read."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:") :].lstrip("/")
    store, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), path
