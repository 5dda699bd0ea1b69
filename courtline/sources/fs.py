"""Small file-system operations on any Hadoop-supported path.

Publishing uses these for marker and pointer files: a table version is
written first, then a new pointer file naming it is added; the greatest
pointer is current. Files are only ever added, never replaced or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that must not exist yet: the text goes to a
    uniquely named file first, which is then renamed into place, so readers
    see the whole file or none. Returns False when the path already exists.
    Nothing is deleted."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, p))


def latest_child(spark: SparkSession, folder: str) -> str | None:
    """The greatest file name directly under ``folder`` (temporary files
    excluded), or None when there is none."""
    names = [n for n, _, _ in listing(spark, folder)
             if not n.endswith(".tmp") and not n.startswith((".", "_"))]
    return max(names) if names else None


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def listing(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(name, size, modification time) of the files directly under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        out.append((st.getPath().getName(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def tree(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of all files below ``root``."""
    fs, p = _fs(spark, root)
    out, files = [], fs.listFiles(p, True) if fs.exists(p) else None
    while files is not None and files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def sequence_name(label: str) -> str:
    """A file name that sorts after every earlier one from this clock."""
    return f"{time.time_ns():020d}-{label}"
