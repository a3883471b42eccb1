"""Where jobs keep their tables.

Tables live in the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can read them and a lost executor never takes a table
with it. The run folder is named by a fingerprint of the input files (names,
sizes, modification times) and of this package's code, so a stage table is
reused only when both its inputs and the code that built it are unchanged.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

from rebuy.session import checkpoint_root


CODE_FOLDERS = ("functions", "operators", "plans", "sources", "streaming")
WORKSPACE_ROOT_KEY = "rebuy.workspace.root"


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the source files that stage tables depend on."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for base, _, files in sorted(walked for part in CODE_FOLDERS for walked in os.walk(os.path.join(root, part))):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(base, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path, JVM) of a path in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


# Source tables whose files decide whether stage tables can be reused.
SOURCE_TABLES = ("invoice_lines", "invoice_lines_text", "model_scores")


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """Digest of every file of the source tables in ``folder``: name, size, modification time.

    Taken anew for every query, so lines that have just landed are never missed.
    """
    digest = hashlib.sha1(folder.encode())
    entries = []
    for name in SOURCE_TABLES:
        fs, root, _ = hadoop_path(spark, f"{folder.rstrip('/')}/{name}.parquet")
        if not fs.exists(root):
            continue
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        digest.update(e.encode())
    return digest.hexdigest()[:12]


def _slug(text: str) -> str:
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", text.rstrip("/").split("/")[-1])[-40:]
    digest = hashlib.sha1(text.encode()).hexdigest()[:8]
    return f"{tail}-{digest}"


class Workspace:
    """A folder of named tables for one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, input_dir: str, fresh: bool = False) -> "Workspace":
        """The run folder for ``input_dir``; ``fresh`` takes a new, empty one.

        The session setting ``rebuy.workspace.root`` moves all run folders
        under another shared folder (for example one per scheduled run).
        """
        base = spark.conf.get(WORKSPACE_ROOT_KEY, None) or f"{checkpoint_root(spark)}/rebuy"
        token = uuid.uuid4().hex[:12] if fresh else f"{code_version()}-{input_fingerprint(spark, input_dir)}"
        return cls(spark, f"{base.rstrip('/')}/{token}/{_slug(input_dir)}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def sub(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table (with its success marker) is at ``path``."""
    fs, p, _ = hadoop_path(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def mark_finished(spark: SparkSession, path: str) -> None:
    """Give a folder the success marker that ``table_exists`` looks for."""
    fs, p, _ = hadoop_path(spark, path + "/_SUCCESS")
    fs.create(p, True).close()


def publish(spark: SparkSession, write, path: str) -> bool:
    """Write a new table next to ``path`` and move it into place.

    ``write`` is called with a private folder that this call creates. The
    move happens only if no table is at ``path`` yet, so two runs building
    the same table never interleave files; the loser removes its own
    private folder. A folder at ``path`` without a success marker is no table:
    it is moved aside, under a name that tells so, and kept. Returns True when
    this call's table was published.
    """
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    write(staging)
    fs, target, jvm = hadoop_path(spark, path)
    _, source, _ = hadoop_path(spark, staging)
    parent = target.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(target) and not table_exists(spark, path):
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{path}.unfinished-{uuid.uuid4().hex[:12]}"))
    if not fs.exists(target) and fs.rename(source, target):
        return True
    fs.delete(source, True)
    return False
