"""Storage for a project's tables, feature views, datasets and entities under one root folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from modelmill.sources.datasets import Dataset
from modelmill.sources.files import Folder
from modelmill.sources.tables import Table

_VIEW_DEFINITION_FILE = "view.json"


@dataclass(frozen=True)
class ViewMetadata:
    """Metadata needed to look up rows in a materialized feature view. ``hidden`` lists the non-feature columns."""

    name: str
    version: str
    entity: str
    keys: list[str]
    time_column: str
    tie_breakers: list[str]
    hidden: list[str]


class Store:
    """Provides access to tables, feature views and datasets by name."""

    def __init__(self, root: Folder):
        self.root = root
        self.spark = root.spark

    def table(
        self, name: str, partitioning: str | None = None, views: Sequence[str] = ()
    ) -> Table:
        return Table(self.root / "tables" / name, partitioning, views)

    def feature_view(
        self,
        name: str,
        version: str,
        partitioning: str | None = None,
        views: Sequence[str] = (),
    ) -> Table:
        return Table(self.root / "feature_views" / name / version, partitioning, views)

    def register_view(self, view: ViewMetadata) -> None:
        """Register a view and its entity if new. Redefining a version raises, as it would break dependent datasets."""
        self.register_entity(view.entity, view.keys)
        folder = self.feature_view(view.name, view.version).folder
        if not (folder / _VIEW_DEFINITION_FILE).exists():
            folder.create_json(_VIEW_DEFINITION_FILE, asdict(view))
        elif ViewMetadata(**folder.read_json(_VIEW_DEFINITION_FILE)) != view:
            raise ValueError(
                f"version {view.version} of view {view.name} is registered with another definition"
            )

    def views(self) -> list[ViewMetadata]:
        """Return metadata for the registered views that have been materialized."""
        root = self.root / "feature_views"
        tables = (
            self.feature_view(name, version)
            for name in root.names()
            for version in (root / name).names()
        )
        folders = (
            table.folder
            for table in tables
            if table.exists() and (table.folder / _VIEW_DEFINITION_FILE).exists()
        )
        return [
            ViewMetadata(**folder.read_json(_VIEW_DEFINITION_FILE))
            for folder in folders
        ]

    def dataset(self, name: str, views: Sequence[str] = ()) -> Dataset:
        return Dataset(self.root / "datasets" / name, views)

    def stream_checkpoint(self, name: str) -> str:
        """Return the stream's fully qualified checkpoint path, regardless of how the root was specified."""
        return (self.root / "streams" / name).qualified()

    def entities(self) -> dict[str, list[str]]:
        """Return the join keys of each registered entity."""
        folder = self.root / "entities"
        return {
            name.removesuffix(".json"): folder.read_json(name)["keys"]
            for name in folder.names()
        }

    def register_entity(self, name: str, keys: Sequence[str]) -> None:
        """Register an entity if new. Changing its join keys raises, as it would break dependent datasets."""
        registered_keys = self.entities().get(name)
        if registered_keys is None:
            (self.root / "entities").create_json(f"{name}.json", {"keys": list(keys)})
        elif registered_keys != list(keys):
            raise ValueError(
                f"entity {name} is registered with the keys {registered_keys}, not {list(keys)}"
            )
