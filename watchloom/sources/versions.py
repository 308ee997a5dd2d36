"""Versioned storage for models and tuned settings. Old versions are retained to allow rollback."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from watchloom.sources.store import OutputFolder, Table, glob_paths


@dataclass(frozen=True)
class VersionStore:
    """Stores versions under ``<name>/version=<n>``. The manifest is written last and marks a version as published."""

    out: OutputFolder
    name: str

    def path(self, version: int, artifact: str) -> str:
        return self.out.path(f"{self.name}/version={version}/{artifact}")

    def table(self, version: int, artifact: str) -> Table:
        return Table(self.out.spark, self.path(version, artifact), format="json")

    def published(self) -> list[int]:
        return self._numbers("/manifest/_SUCCESS")

    def next(self) -> int:
        """Return the next unused version number, counting partially written versions as used."""
        return max(self._numbers(""), default=0) + 1

    def publish(self, version: int, manifest: Mapping[str, Any]) -> None:
        """Publish a version by writing its JSON manifest. ``"promoted": false`` prevents it from becoming current."""
        manifest_df = self.out.one_row(manifest=json.dumps(manifest))
        Table(self.out.spark, self.path(version, "manifest"), format="text").replace(
            manifest_df
        )

    def manifest(self, version: int) -> dict[str, Any]:
        return json.loads(
            self.out.spark.read.text(self.path(version, "manifest")).first()[0]
        )

    def current(self, before: int | None = None) -> int | None:
        """Return the latest promoted version. If ``before`` is set, return the rollback target for that version."""
        candidates = (
            version
            for version in reversed(self.published())
            if before is None or version < before
        )
        return next(
            (
                version
                for version in candidates
                if self.manifest(version).get("promoted", True)
            ),
            None,
        )

    def roll_back(self) -> None:
        """Demote the current version, so that the next run uses the previous promoted one."""
        if (version := self.current()) is None:
            raise ValueError(f"No version of {self.name} is in use")
        self.publish(version, self.manifest(version) | {"promoted": False})

    def _numbers(self, suffix: str) -> list[int]:
        paths = glob_paths(
            self.out.spark, self.out.path(f"{self.name}/version=*{suffix}")
        )
        return sorted(
            int(re.search(rf"version=(\d+){suffix}$", path)[1]) for path in paths
        )
