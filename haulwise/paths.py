"""Working folders and file-system helpers.

Jobs write their intermediate and state tables under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Every run takes a fresh sub-folder
so reruns never overwrite one another.  File-system calls go through Hadoop's
``FileSystem`` so they work the same on HDFS, object stores and local disks.
"""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PUBLISHING = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their "
            "state and intermediate tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/haulwise/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    try:
        return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())
    except Py4JJavaError as err:
        if err.java_exception.getClass().getSimpleName() == "FileNotFoundException":
            return []
        raise


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Creates the file ``path`` with ``text``, complete at once; False if it exists already.

    The text is written aside and renamed, which HDFS does atomically.  A
    local disk has no such rename: there, only jobs of one process are kept apart.
    """
    fs, target = _fs(spark, path)
    _, aside = _fs(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    jvm = spark.sparkContext._jvm
    stream = fs.create(aside, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    with _PUBLISHING:
        try:
            context.rename(aside, target, never_overwrite)
            return True
        except Py4JJavaError as err:
            fs.delete(aside, False)
            if err.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, jpath = _fs(spark, path)
    return fs.getContentSummary(jpath).getLength()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written Spark output."""
    return exists(spark, f"{path}/_SUCCESS")
