"""Tables that are replaced as a whole while others still read them.

Each version of a table has a folder of its own. A small marker, written after
all data, makes a version the current one, so a rebuild that stops half-way
changes nothing and stores without atomic renames are safe too. A marker's name
holds the version's number, its folder, and the version of the table it was built
from. Earlier versions stay readable until someone removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rebuy.plans.workspace import hadoop_path

_MARKER = re.compile(r"^(\d{8})-([0-9a-f]{12})-from-([0-9a-f]{12}|none)$")


@dataclass(frozen=True)
class Version:
    number: int
    token: str
    built_from: str
    path: str


class VersionedTable:
    """A table at ``root`` with one current version, or none yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Version | None:
        """The version whose marker has the highest number (of two equal ones, the later name)."""
        fs, markers, _ = hadoop_path(self.spark, f"{self.root}/current")
        if not fs.exists(markers):
            return None
        names = [m.groups() for s in fs.listStatus(markers) if (m := _MARKER.match(s.getPath().getName()))]
        if not names:
            return None
        number, token, built_from = max(names)
        return Version(int(number), token, built_from, f"{self.root}/{token}")

    def replace(self, write: Callable[[str], None], built_from: Version | None = None) -> Version:
        """Let ``write`` fill a new folder, then make it the current version."""
        before = self.current()
        number, token = (before.number + 1 if before else 1), uuid.uuid4().hex[:12]
        write(f"{self.root}/{token}")
        source = built_from.token if built_from else "none"
        fs, marker, _ = hadoop_path(self.spark, f"{self.root}/current/{number:08d}-{token}-from-{source}")
        fs.create(marker, False).close()
        return Version(number, token, source, f"{self.root}/{token}")
