"""Environment profiles: where each profile finds each dataset.

Profiles come from a small configuration table with columns ``profile``,
``dataset`` and ``location`` (one row per pair). Locations may be relative;
they are resolved against a root folder or URI given by the caller. The table
is configuration, bounded by profiles x datasets, so it is read once on the
driver to plan the scans; no data rows pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from loanbook import schemas


def resolve(root: str | None, location: str) -> str:
    """Join a relative location to ``root``; absolute paths and URIs pass unchanged."""
    if root is None or location.startswith("/") or "://" in location or location.startswith("file:"):
        return location
    return root.rstrip("/") + "/" + location


@dataclass(frozen=True)
class Profiles:
    """Mapping profile -> dataset -> location, matched exactly (case-sensitive)."""

    table: dict[str, dict[str, str]]
    root: str | None = None
    names: tuple[str, ...] = field(default=())

    @classmethod
    def from_rows(cls, rows, root: str | None = None) -> "Profiles":
        table: dict[str, dict[str, str]] = {}
        for profile, dataset, location in rows:
            table.setdefault(profile, {})[dataset] = location
        return cls(table, root, tuple(sorted(table)))

    @classmethod
    def from_table(cls, env_locations: DataFrame, root: str | None = None) -> "Profiles":
        rows = env_locations.select("profile", "dataset", "location").distinct().collect()
        return cls.from_rows([tuple(r) for r in rows], root)

    def check_profile(self, profile: str) -> str:
        if profile not in self.table:
            raise ValueError(
                f"unknown profile {profile!r}; valid profiles: {', '.join(self.names)}")
        return profile

    def location(self, profile: str, dataset: str) -> str:
        """The resolved location of ``dataset`` under ``profile``."""
        self.check_profile(profile)
        schemas.check_dataset(dataset)
        entries = self.table[profile]
        if dataset not in entries:
            raise ValueError(
                f"profile {profile!r} has no location for dataset {dataset!r}; "
                f"it names: {', '.join(sorted(entries))}")
        return resolve(self.root, entries[dataset])

    def locations(self, profile: str) -> dict[str, str]:
        """Resolved locations of all four datasets under ``profile``, in dataset order."""
        self.check_profile(profile)
        return {dataset: self.location(profile, dataset) for dataset in schemas.DATASETS}

    def pairs(self) -> list[tuple[str, str, str]]:
        """Every (profile, dataset, unresolved location) entry, sorted."""
        return sorted((p, d, loc) for p, entries in self.table.items() for d, loc in entries.items())
