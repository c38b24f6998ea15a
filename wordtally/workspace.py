"""Where jobs keep what they write: folders under the cluster's shared checkpoint folder.

Jobs that store results, stage a corpus or cut a long lineage write below the folder the
session names in ``spark.checkpoint.dir``. That folder is shared by every executor, so a
lost executor never takes written data with it. The library never picks a machine-local
folder for a cluster: without that setting, a ``local[...]`` session gets a fresh folder of
its own (its disk is all its tasks share) and any other session gets an error telling it
what to set.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the storage every task shares.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordtally-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage", compression: str | None = None) -> DataFrame:
    """Write a DataFrame as a table in the shared checkpoint folder and read it back.

    Used where a plan must be evaluated exactly once (positions taken after a sort) or
    is read several times: later reads see the same rows, the lineage is cut, and a lost
    executor costs a re-read of the table rather than a recomputation. One job writes it,
    where ``DataFrame.checkpoint`` would compute its input twice. Without a ``compression``
    the session's is used.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.parquet(folder)


def _normalized(path: str) -> str:
    path = path.strip()
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
            break
    return posixpath.normpath(path) if path else path


def is_same_or_inside(inner: str, outer: str) -> bool:
    """True when ``inner`` is ``outer`` or lies below it."""
    i, o = _normalized(inner), _normalized(outer)
    return i == o or i.startswith(o.rstrip("/") + "/")


def check_output_clear_of_inputs(output: str, inputs: list[str]) -> None:
    """Refuse an output folder that is, or contains, one of the inputs.

    Replacing such a folder would delete the data the job is about to read, so the check
    runs before anything is removed.
    """
    for src in inputs:
        if is_same_or_inside(src, output):
            raise ValueError(f"output {output!r} is or contains the input {src!r}")


# --------------------------------------------------------------------------------------
# replacing a folder without deleting anything


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(place)


def beside(spark: SparkSession, path: str, what: str) -> str:
    """A free, hidden name next to ``path``, which folder scans skip."""
    _, place = _file_system(spark, path)
    stamp = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    return f"{place.getParent().toString().rstrip('/')}/_{place.getName()}.{what}-{stamp}"


def put_in_place(spark: SparkSession, written: str, path: str) -> str | None:
    """Move the finished folder ``written`` to ``path``, so that it holds these files alone.

    An earlier result there is not deleted but moved to a hidden name beside it, which is
    returned. A folder that holds anything but an earlier result is refused. The two moves are
    renames: a run that stops before them leaves the earlier result in place.
    """
    system, place = _file_system(spark, path)
    old = None
    if system.exists(place):
        strange = [n for n in (f.getPath().getName() for f in system.listStatus(place)) if not n.startswith(_RESULT_NAMES)]
        if strange:
            raise ValueError(f"{path!r} holds {strange[0]!r}, which is no part of an earlier result")
        old = beside(spark, path, "replaced")
        _move(spark, path, old)
    try:
        _move(spark, written, path)
    except Exception:
        if old:
            _move(spark, old, path)
        raise
    return old


#: How the names in a result folder begin: part files, markers, and versions of earlier releases.
_RESULT_NAMES = ("part-", "_", ".", "v-")


def _move(spark: SparkSession, source: str, target: str) -> None:
    system, place = _file_system(spark, source)
    system.mkdirs(_file_system(spark, target)[1].getParent())
    if not system.rename(place, _file_system(spark, target)[1]):
        raise OSError(f"{source!r} could not be moved to {target!r}")


# --------------------------------------------------------------------------------------
# versioned folders: state that grows by whole versions


def new_version(folder: str) -> str:
    """A fresh version folder below ``folder``; names sort in the order they were made."""
    stamp = f"{time.time_ns() // 1000:020d}"
    return f"{folder.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, folder: str, version: str) -> None:
    """Record ``version`` (written completely) as the newest result of ``folder``.

    Each commit is a marker of its own under ``folder/_versions``; nothing is rewritten or
    removed, so a run that fails before committing leaves the previous result live.
    """
    name = version.rstrip("/").rsplit("/", 1)[-1]
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(
        f"{folder.rstrip('/')}/_versions/{name}"
    )


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest committed version folder of ``folder``, or None if it has none."""
    try:
        names = [r.value for r in spark.read.text(f"{folder.rstrip('/')}/_versions/*").collect()]
    except AnalysisException:
        return None
    return f"{folder.rstrip('/')}/{max(names)}" if names else None


def write_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Write a one-line marker at ``path`` unless one is there; True if this call wrote it.

    Only a marker that can be read counts. What a stopped write left behind holds no line, so
    a restart writes the marker beside it.
    """
    if read_markers(spark, path):
        return False
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)
    if text not in read_markers(spark, path):
        raise RuntimeError(f"the marker at {path} cannot be read back")
    return True


def read_markers(spark: SparkSession, pattern: str) -> list[str]:
    """The lines of all markers matching ``pattern`` (none if there are none)."""
    try:
        return [r.value for r in spark.read.text(pattern).collect()]
    except AnalysisException:
        return []
