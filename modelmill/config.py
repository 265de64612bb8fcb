"""Project configuration, loaded from a single YAML file shared by all stages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, is_dataclass
from datetime import datetime
from functools import cache
from importlib import resources
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

import yaml

from modelmill.functions.dates import as_utc
from modelmill.models.preparation import ModelSpec
from modelmill.models.search import SearchSpace
from modelmill.monitoring.spec import MonitorSpec
from modelmill.operators.feature_view import FeatureView, TableView

PRESETS = ("customer_value", "subscriber_churn", "request_features", "booster_options")


@dataclass(frozen=True)
class Spine:
    """A source table of entity keys and its timestamp column for point-in-time feature lookups."""

    table: str
    time_column: str


@dataclass(frozen=True)
class ViewName:
    name: str
    version: str


@dataclass(frozen=True)
class DatasetSpec:
    """The training dataset: the project's feature view (one row per entity), or a ``spine`` joined to stored ``views``.

    Without a spine, the snapshot time is the run's scheduled time, falling back to ``asof`` and then the current time.
    """

    name: str
    asof: datetime | None = None
    spine: Spine | None = None
    views: Sequence[ViewName] = ()

    def __post_init__(self):
        if self.asof is not None:
            object.__setattr__(self, "asof", as_utc(self.asof))
        if self.views and self.spine is None:
            raise ValueError("a list of views needs a spine")


@dataclass(frozen=True)
class OutputSpec:
    """Output settings. If ``database`` is set, each output is published there as a view named ``<prefix><name>``.

    The last ``keep_replaced`` superseded versions of each output are retained for in-flight readers.
    """

    database: str | None = None
    prefix: str = ""
    keep_replaced: int = 2

    def __post_init__(self):
        if self.keep_replaced < 0:
            raise ValueError("keep_replaced must not be negative")

    def views(self, name: str) -> list[str]:
        return [f"{self.database}.{self.prefix}{name}"] if self.database else []


@dataclass(frozen=True)
class Config:
    view: FeatureView
    dataset: DatasetSpec
    model: ModelSpec
    search: SearchSpace
    monitor: MonitorSpec
    table_views: Sequence[TableView] = ()
    outputs: OutputSpec = OutputSpec()


def load_config(path: str | Path) -> Config:
    return parse_config(Path(path).read_text(encoding="utf-8"))


@cache
def preset(name: str) -> Config:
    """Load a preset configuration bundled with the package."""
    return parse_config(_read_preset(name))


def parse_config(text: str) -> Config:
    """Parse a configuration from YAML. Unknown or missing settings raise an error that names the section.

    With ``extends: <preset>``, omitted sections are inherited from that preset.
    """
    return _build_section(Config, _resolve_sections(text), "configuration")


def _resolve_sections(text: str) -> Any:
    raw = yaml.safe_load(text)
    return (
        _resolve_sections(_read_preset(raw.pop("extends"))) | raw
        if isinstance(raw, dict) and "extends" in raw
        else raw
    )


def _read_preset(name: str) -> str:
    return (resources.files("modelmill") / "conf" / f"{name}.yml").read_text(
        encoding="utf-8"
    )


def _build_section(type_hint: type, settings: Any, section: str) -> Any:
    if get_origin(type_hint) is UnionType:
        return (
            None
            if settings is None
            else _build_section(get_args(type_hint)[0], settings, section)
        )
    if get_origin(type_hint) is Sequence:
        if not isinstance(settings, list):
            raise ValueError(f"{section} must be a list")
        return [
            _build_section(get_args(type_hint)[0], item, f"{section}[{i}]")
            for i, item in enumerate(settings)
        ]
    if not is_dataclass(type_hint):
        return settings
    if not isinstance(settings, dict):
        raise ValueError(f"{section} must be a mapping of settings")
    field_types = get_type_hints(type_hint)
    if unknown_keys := [name for name in settings if name not in field_types]:
        raise ValueError(
            f"{section} has the unknown settings {', '.join(map(str, unknown_keys))}"
        )
    values = {
        name: _build_section(field_types[name], value, f"{section}.{name}")
        for name, value in settings.items()
    }
    try:
        return type_hint(**values)
    except (TypeError, ValueError) as error:
        raise ValueError(f"{section}: {error}") from error
