"""Versioned datasets: numbered snapshots that are immutable once committed."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.sources.files import Folder
from modelmill.sources.frames import require_columns
from modelmill.sources.tables import Table

VERSION_COLUMN = "dataset_version"
_VERSION_PATTERN = re.compile(r"V_([0-9]+)")


def version_name(number: int) -> str:
    return f"V_{number}"


def version_number(name: str) -> int:
    match = _VERSION_PATTERN.fullmatch(name)
    if match is None:
        raise ValueError(f"{name!r} is not a dataset version such as V_1")
    return int(match[1])


class _DatasetVersion(Table):
    def _statement(self, commit) -> str:
        """Build the catalog view's SQL with a leading version column, matching ``Dataset.read``."""
        version = self.folder.path.rpartition("/")[2]
        return f"select '{version}' as {VERSION_COLUMN}, * from ({super()._statement(commit)})"


class Dataset:
    """A dataset with versions ``V_1``, ``V_2``, etc. The catalog ``views`` point to the highest version."""

    def __init__(self, folder: Folder, views: Sequence[str] = ()):
        self.folder, self._views = folder, views

    def versions(self) -> list[str]:
        """Return the committed versions in ascending numeric order."""
        candidates = filter(_VERSION_PATTERN.fullmatch, self.folder.names())
        return sorted(
            (name for name in candidates if self._table(name).exists()),
            key=version_number,
        )

    def latest_version(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"no complete dataset version in {self.folder.path}"
            )
        return versions[-1]

    def next_version(self) -> str:
        return version_name(max(map(version_number, self.versions()), default=0) + 1)

    def read(
        self, version: str | None = None, required: Sequence[str] = ()
    ) -> DataFrame:
        """Read a version (the latest by default), with its name in a leading ``dataset_version`` column."""
        version = version or self.latest_version()
        df = self._table(version).read()
        require_columns(df, required, f"dataset version {version}")
        return df.select(F.lit(version).alias(VERSION_COLUMN), "*")

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Write ``df`` as a new version (the next one by default) and return the version name."""
        version = version or self.next_version()
        self._new_table(version).create(df)
        return version

    def write_many(self, df: DataFrame, versions: Sequence[str]) -> None:
        """Write several new versions in a single job, partitioning ``df`` by its ``dataset_version`` column."""
        existing = [version for version in versions if self._table(version).exists()]
        if existing:
            raise FileExistsError(
                f"the versions {', '.join(existing)} are complete and cannot be written again"
            )
        backfill_folder = self.folder / "backfills" / uuid.uuid4().hex
        df.write.partitionBy(VERSION_COLUMN).parquet(backfill_folder.path)
        schema = df.drop(VERSION_COLUMN).schema
        for version in versions:
            partition = backfill_folder / f"{VERSION_COLUMN}={version}"
            self._new_table(version).adopt(
                schema, *([partition] if partition.exists() else [])
            )

    def _table(self, version: str) -> Table:
        version_number(version)
        return Table(self.folder / version)

    def _new_table(self, version: str) -> Table:
        is_highest = all(
            version_number(other) < version_number(version) for other in self.versions()
        )
        return _DatasetVersion(
            self._table(version).folder, views=self._views if is_highest else ()
        )
