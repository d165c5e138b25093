"""Tables published in versions: all tables of a version become current together, and earlier versions stay readable.

A publication writes its tables to a folder of its own and then a small file,
the version, that names the folder. Readers start from these files, so a
publication that stopped midway is never seen, and whoever reads a version
goes on reading it while the next one is published.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillscope.session import shared_root

#: Setting that names the folder of published tables. Without it they last as long as the application.
TABLES_DIR = "spark.tillscope.tables.dir"


class Version(NamedTuple):
    """A published state: its number (from 1), its folder, and what it was made from."""

    number: int
    folder: str
    source: str


def tables_root(spark: SparkSession) -> str:
    """The folder below which tables are published."""
    return (spark.conf.get(TABLES_DIR, None) or shared_root(spark)).rstrip("/")


def _path(spark: SparkSession, path: str) -> tuple[object, object]:
    """A Hadoop path and its file system."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _read(spark: SparkSession, path: object, fs: object) -> str:
    stream = fs.open(path)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All versions published below ``root``, oldest first."""
    at, fs = _path(spark, f"{root}/versions")
    found = []
    for status in fs.listStatus(at) if fs.exists(at) else []:
        name = status.getPath().getName()
        lines = _read(spark, status.getPath(), fs).split("\n") if name.isdigit() else []
        # A version still being written lacks its last line break.
        if len(lines) == 3:
            found.append(Version(int(name), f"{root}/data/{lines[0]}", lines[1]))
    return sorted(found)


def latest(spark: SparkSession, root: str, source: str | None = None) -> Version | None:
    """The newest version, or the newest made from ``source``; None if there is none."""
    return next((v for v in reversed(versions(spark, root)) if source in (None, v.source)), None)


def publish(spark: SparkSession, root: str, write: Callable[[str], None], source: str = "") -> Version:
    """Publish what ``write`` puts into the folder that it is given, as the next version below ``root``.

    ``source`` says in one line what the tables were made from. Versions of
    several publishers at a time get different numbers, in the order in which they finish.
    """
    folder = uuid.uuid4().hex
    write(f"{root}/data/{folder}")
    number = max((v.number for v in versions(spark, root)), default=0)
    while True:
        number += 1
        at, fs = _path(spark, f"{root}/versions/{number:08}")
        if fs.exists(at):
            continue
        try:
            stream = fs.create(at, False)
        except Exception:
            if fs.exists(at):  # another publisher took the number
                continue
            raise
        stream.write(bytearray(f"{folder}\n{source}\n".encode()))
        stream.close()
        return Version(number, f"{root}/data/{folder}", source)


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], source: str = "") -> Version:
    """Publish several tables together, as Parquet."""

    def write(folder: str) -> None:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")

    return publish(spark, root, write, source)


def read_published(spark: SparkSession, root: str, name: str, number: int | None = None) -> DataFrame:
    """A table of the newest version, or of version ``number``."""
    found = [v for v in versions(spark, root) if number in (None, v.number)]
    if not found:
        raise ValueError(f"no version {number or ''} of {name} below {root}")
    return spark.read.parquet(f"{found[-1].folder}/{name}")
