"""Datasets that readers find by name, and that change together.

Every dataset is a folder of versions (``<root>/<name>/version=...``). A run writes new versions beside the old ones and
then adds one small file to ``<root>/release_log`` that names them all. That file is the switch: it appears at once, so who
reads before it, or after a run that stopped, finds every dataset as the last finished run left it.

Each dataset also has a view in Spark's catalog, which looks up the newest release whenever it is read. The view never
changes; ``spark.table(name)`` works from any tool that shares the catalog.
"""

from __future__ import annotations

import time
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.sources.lake import VERSION_PREFIX, file_system, list_folders, new_run_dir, new_version, write_by_date

RELEASES = "release_log"
_NULL_DAY = "date=__HIVE_DEFAULT_PARTITION__"
_ROOT_PROPERTY = "release_root"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _with_day(df: DataFrame, day: T.DataType) -> T.StructType:
    return T.StructType([*df.schema, T.StructField("date", day)])


def _release_names(spark: SparkSession, root: str) -> list[str]:
    """The files of all finished releases, newest first."""
    fs, path = file_system(spark, f"{root}/{RELEASES}")
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted((n for n in names if not n.startswith(".")), reverse=True)


def _released(spark: SparkSession, root: str, release: str) -> dict[str, str]:
    """The datasets of one release, each with the folder of its version."""
    fs, path = file_system(spark, f"{root}/{RELEASES}/{release}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return {name: version for _, version, name in (line.split(" ", 2) for line in text.splitlines())}


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of dataset ``name`` in the newest release that has it; None before the first."""
    root = root.rstrip("/")
    for release in _release_names(spark, root):
        version = _released(spark, root, release).get(name)
        if version:
            return f"{root}/{name}/{version}"
    return None


def superseded_versions(spark: SparkSession, root: str, older_than: timedelta) -> list[str]:
    """Folders of versions that no reader finds any more and that are older than ``older_than``.

    These are versions replaced by a later release, and those of runs that stopped. Nothing is deleted here: hand the list
    to the storage's own clean-up. The age must exceed the longest run and the longest query.
    """
    root = root.rstrip("/")
    current: dict[str, str] = {}
    for release in _release_names(spark, root):
        current = _released(spark, root, release) | current
    limit = f"{VERSION_PREFIX}{time.time_ns() - int(older_than.total_seconds() * 1e9):020d}"
    return [
        f"{root}/{name}/{version}"
        for name in sorted(set(list_folders(spark, root)) - {RELEASES})
        for version in sorted(list_folders(spark, f"{root}/{name}"))
        if version.startswith(VERSION_PREFIX) and version < limit and version != current.get(name)
    ]


class Release:
    """One run's new versions of any number of datasets under ``root``, invisible until :meth:`finish`.

    ``schema`` is the catalog schema of the views, the session's current one by default.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.version = new_version()
        self.rows: dict[str, int | None] = {}
        self._by_day: set[str] = set()

    def write(self, df: DataFrame, name: str, time_col: str | None = None, count: bool = True) -> DataFrame:
        """Write the next version of dataset ``name`` and return its rows, read back.

        With ``time_col`` it is laid out by calendar day, and days that ``df`` doesn't have are taken over from the
        released version. Without ``count`` the rows written are not counted, which saves reading them.
        """
        if not name.isidentifier() or name == RELEASES:
            raise ValueError(f"{name!r} can't name a view")
        path = f"{self.root}/{name}/{self.version}"
        if time_col is None:
            df.write.parquet(path)
            written = self.spark.read.schema(df.schema).parquet(path)
            self.rows[name] = written.count() if count else None
            return written
        write_by_date(df, time_col, path)
        written = self.spark.read.schema(_with_day(df, T.DateType())).parquet(path)
        self.rows[name] = written.count() if count else None
        self._keep_other_days(df, name, time_col, path)
        if not list_folders(self.spark, path):  # keeps the columns readable
            df.limit(0).coalesce(1).write.parquet(f"{path}/{_NULL_DAY}")
        self._by_day.add(name)
        return written.select(df.columns)

    def _keep_other_days(self, df: DataFrame, name: str, time_col: str, path: str) -> None:
        before = current_path(self.spark, self.root, name)
        if before is None:
            return
        here = set(list_folders(self.spark, path))
        days = [day.removeprefix("date=") for day in list_folders(self.spark, before) if day not in here]
        if days:
            old = self.spark.read.schema(_with_day(df, T.StringType())).parquet(before)
            kept = old.where(F.coalesce("date", F.lit(_NULL_DAY.removeprefix("date="))).isin(days))
            write_by_date(kept.select(df.columns), time_col, path)

    def _view(self, name: str) -> str:
        return ".".join(map(_quoted, [self.schema, name] if self.schema else [name]))

    def _create_view(self, name: str) -> None:
        """The releases are listed before the dataset's files, so a release found there has all its files here."""
        helpers = "version, date" if name in self._by_day else "version"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view(name)} TBLPROPERTIES ('{_ROOT_PROPERTY}' = '{self.root}') AS "
            f"WITH newest AS (SELECT split_part(max(value), ' ', 2) AS folder FROM text.{_quoted(f'{self.root}/{RELEASES}')} "
            f"WHERE split_part(value, ' ', 3) = '{name}') "
            f"SELECT * EXCEPT ({helpers}) FROM parquet.{_quoted(f'{self.root}/{name}')} "
            f"WHERE concat('{VERSION_PREFIX}', version) = (SELECT folder FROM newest)"
        )

    def _view_root(self, name: str) -> str | None:
        """The root that the dataset's view reads, None without a view."""
        if not self.spark.catalog.tableExists(self._view(name)):
            return None
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self._view(name)}").collect()
        return next((row["value"] for row in found if row["key"] == _ROOT_PROPERTY), "")

    def finish(self) -> DataFrame:
        """Make all new versions visible at once. Returns dataset and rows, the rows this run wrote to each (NULL if not counted)."""
        fs, folder = file_system(self.spark, f"{self.root}/{RELEASES}")
        fs.mkdirs(folder)
        roots = {name: self._view_root(name) for name in self.rows}
        for name, root in roots.items():
            if root is None:  # empty until the switch
                self._create_view(name)
        release = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        hidden, final = (file_system(self.spark, f"{self.root}/{RELEASES}/{n}")[1] for n in (f".{release}", release))
        lines = "".join(f"{release} {self.version} {name}\n" for name in self.rows)
        stream = fs.create(hidden, False)
        try:
            stream.write(bytearray(lines.encode()))
        finally:
            stream.close()
        if not fs.rename(hidden, final):
            raise OSError(f"could not publish release {release} under {self.root}")
        for name, root in roots.items():
            if root not in (None, self.root):  # the name moves here from another place
                self._create_view(name)
        return self.spark.createDataFrame(list(self.rows.items()), "dataset string, rows bigint")


def publish_mart(df: DataFrame, root: str, name: str, count: bool = True) -> str:
    """Publish ``df`` as the new version of dataset ``name`` under ``root``; returns the folder written."""
    release = Release(df.sparkSession, root)
    release.write(df, name, count=count)
    release.finish()
    return f"{release.root}/{name}/{release.version}"


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Dataset ``name`` as the newest release under ``root`` has it."""
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"{name!r} has no published version under {root}")
    return spark.read.parquet(path)


def replace_mart(df: DataFrame, name: str, marts_root: str | None = None) -> DataFrame:
    """Publish ``df`` as mart ``name`` and return the published rows.

    Without ``marts_root`` the mart goes to a fresh folder under the shared work folder.
    """
    marts_root = marts_root or new_run_dir(df.sparkSession, "marts")
    publish_mart(df, marts_root, name)
    return read_mart(df.sparkSession, marts_root, name)
