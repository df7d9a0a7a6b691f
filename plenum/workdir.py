"""Durable working folders in the cluster's shared checkpoint location.

Jobs that write intermediate or final tables (PageRank iterations, ingest
outputs, streaming checkpoints) put them under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage that outlives
any executor. File operations go through Hadoop's FileSystem API so they work
on any storage Spark can reach.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) before running jobs that write state")
    return path.rstrip("/")


# Version of the on-disk layout of job state. State written under another
# layout is never read (or touched): a new layout starts in a new folder.
STATE_LAYOUT = "layout-4"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job under the shared folder, e.g. ``<shared>/plenum/layout-4/ingest``."""
    return "/".join([shared_dir(spark), "plenum", STATE_LAYOUT, *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return job_dir(spark, job, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was committed (holds ``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a commit marker (write, then rename)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        return
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a marker file written by :func:`write_marker`."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def input_files(spark: SparkSession, path: str) -> list[str]:
    """Identity of every file at or below ``path``: its place, size and modification time."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(found)


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:24]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Short identity of all files at ``path``, for state that holds for exactly this input."""
    return _short_hash("|".join([path, *input_files(spark, path)]))


def growing_state_dir(spark: SparkSession, job: str, path: str) -> str:
    """State folder of a job that takes new files of ``path`` as they land.

    The same folder is returned as long as every file seen before is still
    there unchanged. Otherwise the job starts afresh in a new folder.
    """
    files = input_files(spark, path)
    states = Versions(spark, job_dir(spark, job, _short_hash(path)))
    state, *seen = (states.current() or "").split("\n")
    if not state or not set(seen) <= set(files):
        state, seen = states.new_path(), []
    if seen != files:
        states.commit("\n".join([state, *files]))
    return state


def attempt_name() -> str:
    """A fresh, unique folder name for one write attempt."""
    return uuid.uuid4().hex


def complete_children(spark: SparkSession, path: str) -> list[str]:
    """Paths of the committed table folders directly under ``path``, sorted by name."""
    return [f"{path}/{n}" for n in child_names(spark, path) if is_complete_table(spark, f"{path}/{n}")]


class Versions:
    """A folder of immutable versions of a result; the newest committed one is current.

    Each write goes to a new folder under ``<root>/data`` and becomes current
    when a commit marker naming it is written under ``<root>/commits``.
    Nothing is ever deleted or overwritten: a failed write simply never gets
    a marker. Commit names lead with a sequence number, so one writer per root
    is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[str]:
        return [n for n in child_names(self.spark, f"{self.root}/commits") if not n.endswith(".tmp")]

    def new_path(self) -> str:
        """Folder for a new, not yet committed version."""
        return f"{self.root}/data/{attempt_name()}"

    def commit(self, path: str) -> None:
        """Make ``path`` (or any text describing the version) the current version."""
        seq = len(self._commits()) + 1
        write_marker(self.spark, f"{self.root}/commits/{seq:010d}-{attempt_name()[:8]}", path)

    def current(self) -> str | None:
        """Text of the current commit (a path unless the writer stored more), or None before the first."""
        commits = self._commits()
        return read_marker(self.spark, f"{self.root}/commits/{commits[-1]}").strip() if commits else None
