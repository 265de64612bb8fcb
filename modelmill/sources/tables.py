"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old data before the new data is written. Instead, every write goes
to a new folder and is published by a small commit file that lists the active folders. A job that fails midway
leaves the table unchanged, and a previously read DataFrame stays valid until its folders expire.
"""

from __future__ import annotations

import dataclasses
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelmill.operators.joins import join_null_safe, lookup_join
from modelmill.sources.files import Folder
from modelmill.sources.frames import SchemaError, literal_frame
from modelmill.sources.partitioning import quoted

# Upserts are merged on read, so they are compacted once more than this many are pending.
MAX_PENDING_UPSERTS = 12
# Compaction merges only the deltas until they reach this fraction of the base size; then it rewrites the table.
REWRITE_THRESHOLD = 0.2

_WRITE = "table_write"
_PARTITION = "table_partition"
_COMPRESSION = "zstd"

_log = logging.getLogger(__name__)


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stream and batch ID."""

    stream: str
    number: int


class _Part(NamedTuple):
    """A data folder. If ``keys`` is set, it first deletes earlier rows whose keys are in the ``retracted`` folder."""

    rows: str
    keys: Sequence[str] = ()
    retracted: str | None = None


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: StructType | None = None
    parts: tuple[_Part, ...] = ()
    last_batches: dict[str, int] = field(default_factory=dict)
    partitioning: str | None = None
    origin: str | None = None

    @property
    def folders(self) -> set[str]:
        return {
            name for part in self.parts for name in (part.rows, part.retracted) if name
        }

    def but(self, **changes) -> _Commit:
        return dataclasses.replace(self, **changes)


class Table:
    """A Parquet table that supports a single writer and concurrent readers.

    ``partitioning`` applies to full writes; incremental writes use the existing partitioning. Every commit refreshes
    the catalog ``views``, along with any added through ``expose_as``.
    """

    def __init__(
        self, folder: Folder, partitioning: str | None = None, views: Sequence[str] = ()
    ):
        self.folder, self.spark = folder, folder.spark
        self._partitioning = partitioning
        self._views = views
        self._commits = folder / "commits"
        self._seen = _Commit(partitioning=partitioning)

    def exists(self) -> bool:
        """Return whether any write has been committed. Storage errors propagate instead of returning False."""
        return self._head().number > 0

    @property
    def origin(self) -> str | None:
        """The source identifier recorded by the last ``replace``."""
        return self._head().origin

    @property
    def is_as_replaced(self) -> bool:
        """Whether the table has an origin and is unmodified since the ``replace`` that set it."""
        head = self._head()
        previous_origin = (
            self._load(_commit_filename(head.number - 1)).origin
            if head.number > 1
            else None
        )
        return head.origin not in (None, previous_origin)

    def read(self, empty_schema: StructType | str | None = None) -> DataFrame:
        """Read the committed rows. A missing table raises, or reads as empty if ``empty_schema`` is given."""
        head = self._head()
        if head.schema is not None:
            return self._rows(head)
        if empty_schema is None:
            raise FileNotFoundError(f"no complete table at {self.folder.path}")
        return literal_frame(self.spark, [], empty_schema)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the committed rows, pruned to the partitions that ``df`` would be written to."""
        head = self._head()
        if head.partitioning is None or not head.parts:
            return self.read()
        return self._rows(
            head,
            [
                value
                for (value,) in df.selectExpr(head.partitioning).distinct().collect()
            ],
        )

    def replace(
        self, df: DataFrame, origin: str | None = None, gather: bool = True
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        With ``gather=False`` the shuffle is skipped, and each task writes one file per table partition in its data.
        """
        head = self._head().but(
            schema=df.schema, partitioning=self._partitioning, origin=origin
        )
        self._commit(
            head.but(parts=(_Part(self._write(df, head.partitioning, gather)),))
        )

    def replace_unless(self, flag_column: str, df: DataFrame, origin: str) -> None:
        """Like ``replace``, but retain existing rows where ``flag_column`` is true. Always use the same flag per table.

        Flagged rows are written to separate folders, so the next call can reuse them without copying data.
        The table is fully rewritten only after another kind of write, or once too many folders have accumulated.
        """
        head, df = self._conform(df, None)
        is_flagged = F.col(flag_column).eqNullSafe(True)
        retained_parts = head.parts[:-1]
        flagged_df = df.filter(is_flagged)
        if head.partitioning:
            flagged_df = rebalance_by_partition(flagged_df, head.partitioning)
        if not (self.is_as_replaced and 0 < len(retained_parts) <= MAX_PENDING_UPSERTS):
            retained_parts = ()
            flagged_df = self._rows(head).filter(is_flagged).union(flagged_df)
        flagged_part = _Part(self._write(flagged_df, head.partitioning, gather=False))
        unflagged_part = _Part(self._write(df.filter(~is_flagged), head.partitioning))
        self._commit(
            head.but(
                parts=(*retained_parts, flagged_part, unflagged_part), origin=origin
            )
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raises ``FileExistsError`` if it already exists."""
        self._refuse_existing()
        part = _Part(self._write(df, self._partitioning))
        self._commit(
            _Commit(schema=df.schema, parts=(part,), partitioning=self._partitioning)
        )

    def adopt(self, schema: StructType, *locations: Folder) -> None:
        """Create the table over existing Parquet data without copying it. With no locations, the table is empty."""
        self._refuse_existing()
        self._commit(
            _Commit(
                schema=schema,
                parts=tuple(_Part(location.qualified()) for location in locations),
            )
        )

    def create_empty(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before any data arrives."""
        if not self.exists():
            self._commit(_Commit(schema=schema, partitioning=self._partitioning))

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``df``, whose column names and types must match the table schema."""
        head, df = self._conform(df, batch)
        self._commit(self._with_part(head, _Part(self._write(df, head.partitioning))))

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate ``df`` on ``key`` and return the rows whose key is not yet in the table.

        Rows with the same key must be exact duplicates, so they share a partition and all others can be pruned.
        """
        new_df = df.dropDuplicates([key])
        if self._head().parts:
            # IDs tend to increase over time, so a range filter skips more data using Parquet min/max statistics.
            min_key, max_key = df.agg(F.min(key), F.max(key)).first()
            new_df = new_df.join(
                self.read_near(df)
                .select(key)
                .filter(F.col(key).between(min_key, max_key)),
                key,
                "left_anti",
            )
        return new_df.select(df.columns)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Idempotently append one row for each ``key`` that is not yet in the table."""
        self.append(self.unseen(df, key))

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        retract: DataFrame | None = None,
        batch: MicroBatch | None = None,
    ) -> DataFrame:
        """Delete existing rows whose ``keys`` appear in ``retract`` (default: ``df``), then insert ``df``.

        Writes only the delta and returns the inserted rows as stored. Key matching is null-safe. ``batch`` is recorded
        in the same commit for ``has_applied``. In a partitioned table, the keys must determine the partition.
        """
        head, df = self._conform(df, batch)
        data_folder = self._write(df, head.partitioning)
        part = _Part(data_folder)
        if head.parts:
            delete_folder = (
                data_folder
                if retract is None
                else self._write(retract.select(*keys).distinct(), head.partitioning)
            )
            part = _Part(data_folder, list(keys), delete_folder)
        head = self._with_part(head, part)
        if sum(bool(pending.keys) for pending in head.parts) > MAX_PENDING_UPSERTS:
            head = head.but(parts=self._compacted(head))
        self._commit(head)
        return self._scan(head, [data_folder])

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether this batch, or a later one from the same stream, has been committed."""
        return self._head().last_batches.get(batch.stream, -1) >= batch.number

    def expose_as(self, view: str) -> None:
        """Expose the table as a catalog view that is refreshed on every commit. No data is copied."""
        self._point(view)

    def superseded(self, keep: int = 0) -> list[str]:
        """List data folders no longer referenced by the latest commit, the ``keep`` commits before it, or a view.

        Uncommitted writes are never listed, so this is safe to call while a job is running.
        """
        latest_number = self._head().number
        views_folder = self.folder / "views"
        view_markers = [
            max((views_folder / view).names(), default=None)
            for view in views_folder.names()
        ]
        # A job may fail between refreshing a view and writing its marker, so retain all commits from the marker onward.
        oldest_retained = max(
            1,
            min(
                [
                    latest_number - keep,
                    *(int(name.partition(".")[0]) for name in view_markers if name),
                ]
            ),
        )
        commit_folders = [
            self._load(_commit_filename(number)).folders
            for number in range(1, latest_number + 1)
        ]
        expired = (
            set()
            .union(*commit_folders[: oldest_retained - 1])
            .difference(*commit_folders[oldest_retained - 1 :])
        )
        return [
            self._locate(name)
            for name in (self.folder / "data").names()
            if name in expired
        ]

    def _point_views(self) -> None:
        for view in {*self._views, *(self.folder / "views").names()}:
            database = view.rpartition(".")[0]
            if (
                view in self._views
                or not database
                or self.spark.catalog.databaseExists(database)
            ):
                self._point(view)
            else:
                _log.warning(
                    "this session's catalog lacks %s, so the view %s keeps its earlier rows",
                    database,
                    view,
                )

    def _point(self, view: str) -> None:
        head = self._head()
        marker_folder = self.folder / "views" / view
        self.spark.sql(
            f"create or replace view {'.'.join(map(quoted, view.split('.')))} as {self._statement(head)}"
        )
        if not (marker_folder / _commit_filename(head.number)).exists():
            marker_folder.create_json(_commit_filename(head.number), {})

    def _statement(self, commit: _Commit) -> str:
        """Build a session-independent SQL query equivalent to ``_rows``."""
        column_types = {
            column.name: column.dataType.simpleString() for column in commit.schema
        }

        def build_union_sql(
            folders: Sequence[tuple[int, str]], columns: Sequence[str]
        ) -> str:
            typed_nulls = (
                f"cast(null as {column_types[name]}) as {quoted(name)}"
                for name in columns
            )
            selects = [f"select {', '.join(typed_nulls)}, 0 as _step where false"]
            for step, name in folders:
                if (folder := Folder(self.spark, self._locate(name))).size():
                    column_list = ", ".join(map(quoted, columns))
                    selects.append(
                        f"select {column_list}, {step} from parquet.{quoted(folder.qualified())}"
                    )
            return " union all ".join(selects)

        indexed_parts = list(enumerate(commit.parts))
        from_clause = f"({build_union_sql([(step, part.rows) for step, part in indexed_parts], commit.schema.names)}) stored"
        for keys in {tuple(part.keys) for part in commit.parts if part.keys}:
            deletes_sql = build_union_sql(
                [
                    (step, part.retracted)
                    for step, part in indexed_parts
                    if tuple(part.keys) == keys
                ],
                keys,
            )
            key_conditions = "".join(
                f" and stored.{quoted(key)} <=> later.{quoted(key)}" for key in keys
            )
            from_clause += f" left anti join ({deletes_sql}) later on stored._step < later._step{key_conditions}"
        return f"select * except (_step) from {from_clause}"

    def _rows(
        self, commit: _Commit, partitions: Sequence[int | None] | None = None
    ) -> DataFrame:
        """Merge a commit's parts on read. Each upsert starts a generation whose deletes apply only to earlier ones."""
        generation = 0
        folders_by_generation = defaultdict(list)
        deletes_by_keys = defaultdict(list)
        for part in commit.parts:
            if part.keys:
                generation += 1
                deletes = self._scan(commit, [part.retracted], partitions).select(
                    *part.keys
                )
                deletes_by_keys[tuple(part.keys)].append(
                    deletes.withColumn("_retracted_in", F.lit(generation))
                )
            folders_by_generation[generation].append(part.rows)
        scans = [
            self._scan(commit, names, partitions)
            for names in folders_by_generation.values()
        ]
        if not deletes_by_keys:
            return scans[0] if scans else literal_frame(self.spark, [], commit.schema)
        df = reduce(
            DataFrame.union,
            (
                scan.withColumn("_added_in", F.lit(n))
                for n, scan in zip(folders_by_generation, scans)
            ),
        )
        join_later_deletes = partial(
            join_null_safe, also=[F.col("_added_in") < F.col("_retracted_in")]
        )
        for keys, deletes in deletes_by_keys.items():
            df = lookup_join(
                df,
                reduce(DataFrame.union, deletes),
                keys,
                "left_anti",
                join_later_deletes,
            )
        return df.drop("_added_in")

    def _with_part(self, commit: _Commit, part: _Part) -> _Commit:
        """Add ``part`` to the commit unless it has no files, so empty batches do not slow down reads."""
        folders = (
            Folder(self.spark, self._locate(name))
            for name in {part.rows, part.retracted} - {None}
        )
        return (
            commit.but(parts=(*commit.parts, part))
            if any(map(Folder.size, folders))
            else commit
        )

    def _compacted(self, commit: _Commit) -> tuple[_Part, ...]:
        """Compact the commit into fewer parts. Small deltas on the same key columns do not rewrite the base data."""
        upserts = [part for part in commit.parts if part.keys]
        first_upsert_index = commit.parts.index(upserts[0])
        base_parts = commit.parts[:first_upsert_index]
        delta_parts = commit.parts[first_upsert_index:]
        same_keys = all(part.keys == upserts[0].keys for part in upserts)
        if not same_keys or self._size(delta_parts) >= REWRITE_THRESHOLD * self._size(
            base_parts
        ):
            return (_Part(self._write(self._rows(commit), commit.partitioning)),)
        keys = upserts[0].keys
        write = partial(self._write, partitioning=commit.partitioning)
        deleted_keys_df = (
            self._scan(commit, [part.retracted for part in upserts])
            .select(*keys)
            .distinct()
        )
        return (
            *base_parts,
            _Part(
                write(self._rows(commit.but(parts=delta_parts))),
                keys,
                write(deleted_keys_df),
            ),
        )

    def _size(self, parts: Sequence[_Part]) -> int:
        return sum(Folder(self.spark, self._locate(part.rows)).size() for part in parts)

    def _conform(
        self, df: DataFrame, batch: MicroBatch | None
    ) -> tuple[_Commit, DataFrame]:
        head = self._head()
        if batch:
            head = head.but(
                last_batches=head.last_batches | {batch.stream: batch.number}
            )
        if head.schema is None:
            return head.but(schema=df.schema), df
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in head.schema
        }:
            raise SchemaError(
                f"{df.schema.simpleString()} does not fit the stored {head.schema.simpleString()}"
            )
        return head, df.select(head.schema.names)

    def _refuse_existing(self) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self.folder.path} is complete and cannot be written again"
            )

    def _locate(self, name: str) -> str:
        return name if "/" in name else (self.folder / "data" / name).path

    def _scan(
        self,
        commit: _Commit,
        names: Sequence[str],
        partitions: Sequence[int | None] | None = None,
    ) -> DataFrame:
        if commit.partitioning is None:
            return self.spark.read.schema(commit.schema).parquet(
                *map(self._locate, names)
            )
        read_schema = (
            StructType(list(commit.schema))
            .add(_WRITE, "string")
            .add(_PARTITION, "long")
        )
        reader = self.spark.read.schema(read_schema).option(
            "basePath", (self.folder / "data").path
        )
        df = reader.parquet(*map(self._locate, names))
        partition = F.col(_PARTITION)
        if partitions is not None:
            df = df.filter(
                partition.isin(list(partitions))
                | (partition.isNull() & F.lit(None in partitions))
            )
        return df.drop(_WRITE, _PARTITION)

    def _write(
        self, df: DataFrame, partitioning: str | None, gather: bool = True
    ) -> str:
        folder = (self.folder / "data").new_child(f"{_WRITE}=")
        if partitioning is None:
            writer = df.write
        else:
            output_df = rebalance_by_partition(df, partitioning) if gather else df
            writer = output_df.withColumn(
                _PARTITION, F.expr(partitioning)
            ).write.partitionBy(_PARTITION)
        writer.parquet(folder.path, compression=_COMPRESSION)
        return folder.path.rpartition("/")[2]

    def _head(self) -> _Commit:
        """Return the latest commit, listing the commit log only if the cached commit is missing or stale."""
        if (
            self._seen.number
            and not (self._commits / _commit_filename(self._seen.number + 1)).exists()
        ):
            return self._seen
        if names := self._commits.names():
            self._seen = self._load(names[-1])
        return self._seen

    def _load(self, name: str) -> _Commit:
        raw_commit = _Commit(**self._commits.read_json(name))
        parts = tuple(_Part(**part) for part in raw_commit.parts)
        return raw_commit.but(
            schema=StructType.fromJson(raw_commit.schema), parts=parts
        )

    def _commit(self, staged: _Commit) -> None:
        """Publish ``staged`` under the next commit number. Fails if another writer has already used that number."""
        commit = staged.but(number=staged.number + 1, schema=staged.schema.toNullable())
        serialized_fields = {
            "schema": commit.schema.jsonValue(),
            "parts": [part._asdict() for part in commit.parts],
        }
        self._commits.create_json(
            _commit_filename(commit.number), vars(commit) | serialized_fields
        )
        self._seen = commit
        self._point_views()


def rebalance_by_partition(df: DataFrame, partitioning: str) -> DataFrame:
    """Shuffle ``df`` to colocate rows by table partition. Large partitions are split across several tasks."""
    return (
        df.withColumn(_PARTITION, F.expr(partitioning))
        .hint("rebalance", _PARTITION)
        .drop(_PARTITION)
    )


def _commit_filename(number: int) -> str:
    return f"{number:012d}.json"
