"""Configuration for a lakehouse environment."""

import tomllib
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any

from deskhouse.domain import (
    HISTORY,
    STABLE_PERIOD,
    STANDARD_RULES,
    Period,
    ServiceRules,
)
from deskhouse.storage.catalog import Storage


@dataclass(frozen=True)
class LayerNames:
    landing: str = "landing"
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


@dataclass(frozen=True)
class LakehouseConfig:
    """Environment-specific settings.

    Attributes:
        storage: managed or external storage, and the catalog.
        layers: the names of the four layers.
        calendar: the date range covered by the time series and the date dimension.
        rules: SLAs and the KPI rule.
        quarantine: quarantine rows that cannot be keyed in gold instead of failing validation.
        stable_keys: preserve surrogate keys of existing dimension members instead of renumbering.
        stable_from: the date from which incident volumes are stable enough for training.
        files_per_batch: files per commit for landing, bronze ingestion and the streaming jobs.
    """

    storage: Storage = Storage()
    layers: LayerNames = LayerNames()
    calendar: Period = HISTORY
    rules: ServiceRules = STANDARD_RULES
    quarantine: bool = False
    stable_keys: bool = False
    stable_from: date = STABLE_PERIOD.first
    files_per_batch: int = 10_000

    @property
    def stable_period(self) -> Period:
        return Period(max(self.stable_from, self.calendar.first), self.calendar.last)

    @classmethod
    def from_file(cls, path: str | Path) -> "LakehouseConfig":
        """Load a TOML file. Omitted settings use their defaults; unknown ones raise an error."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            return cls(
                storage=Storage(**settings.pop("storage", {})),
                layers=LayerNames(**settings.pop("layers", {})),
                calendar=replace(HISTORY, **settings.pop("calendar", {})),
                rules=_parse_service_rules(settings.pop("rules", {})),
                **settings,
            )
        except TypeError as error:
            raise ValueError(f"invalid setting in {path}: {error}") from error


def _parse_service_rules(settings: dict[str, Any]) -> ServiceRules:
    rules = ServiceRules(**settings)
    sla_hours = {int(priority): hours for priority, hours in rules.sla_hours.items()}
    return replace(
        rules, sla_hours=sla_hours, kpi_priorities=tuple(rules.kpi_priorities)
    )
