"""Whole-folder replacement that readers see all at once.

A published folder holds complete versions side by side and, in ``_published``, one empty file per switch whose
name orders it and names its version. Creating that file is the whole switch, and file systems do it atomically: a
stop before it leaves the old version current, a stop after it the new one. Versions are never changed by a switch,
so whoever began to read the old one finishes on its rows.

A version may be one table or a folder of tables that must change together. Superseded versions stay until an
operator removes them; ``superseded`` lists them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SWITCHES = "_published"


def _path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers see them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _switches(spark: SparkSession, root: str) -> list[str]:
    files, folder = _path(spark, f"{root}/{SWITCHES}")
    # the root may be a single file
    if not files.isDirectory(folder.getParent()) or not files.isDirectory(folder):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(folder))


def new_version(root: str) -> str:
    """A fresh folder in ``root`` to write the next version to; readers do not see it before ``publish``."""
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make a completely written ``version`` the one that readers of ``root`` find."""
    switches = _switches(spark, root)
    number = int(switches[-1].split("-")[0]) + 1 if switches else 0
    files, switch = _path(spark, f"{root.rstrip('/')}/{SWITCHES}/{number:09d}-{version.rsplit('/', 1)[1]}")
    files.create(switch, False).close()


def current(spark: SparkSession, root: str) -> str:
    """The folder to read for ``root``: its current version, or ``root`` itself where nothing was published."""
    switches = _switches(spark, root)
    return f"{root.rstrip('/')}/{switches[-1].split('-', 1)[1]}" if switches else root


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Versions that were current once and are no longer."""
    names = [name.split("-", 1)[1] for name in _switches(spark, root)]
    return [f"{root.rstrip('/')}/{name}" for name in dict.fromkeys(names) if name != names[-1]]
