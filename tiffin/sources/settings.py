"""Build connectors from a settings file, resolving secrets from environment variables."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from datetime import datetime, timedelta
from string import Template
from typing import Any

from tiffin.sources import feeds
from tiffin.sources.document_store import Collection
from tiffin.sources.extract import (
    USUAL_OVERLAP,
    Connector,
    DocumentExport,
    DocumentStore,
    PagedDeliveries,
    PagedList,
    RelationalTable,
)
from tiffin.sources.jdbc import Database
from tiffin.sources.paged import HttpPages

Settings = Mapping[str, Any]

_SOURCES = {source.name: source for source in feeds.ALL_SOURCES}


def _resolve_env_vars(values: Mapping[str, str]) -> dict[str, str]:
    """Replace each ``$NAME`` with the value of that environment variable, which must be set."""
    return {
        name: Template(value).substitute(os.environ) for name, value in values.items()
    }


def database_from_settings(settings: Settings) -> Database:
    """Build a ``Database`` from ``url`` and, optionally, ``properties`` and its other fields."""
    return Database(
        **{**settings, "properties": _resolve_env_vars(settings.get("properties", {}))}
    )


def _build_connector(
    source: feeds.Source, location: str, system: Settings
) -> Connector:
    overlap_hours = system.get("overlap_hours")
    overlap = USUAL_OVERLAP if overlap_hours is None else timedelta(hours=overlap_hours)
    if source.system == "bonuses":
        return RelationalTable(
            source, database_from_settings(system["database"]), location
        )
    if source.system == "orders" and "connector" in system:
        options = _resolve_env_vars(system.get("options", {}))
        options[system.get("source_option", "collection")] = location
        return DocumentStore(
            Collection(source.name, source, system["connector"], options), overlap
        )
    if source.system == "orders":
        return DocumentExport(source, location, system["corrupt_lines"])
    fetch_page = HttpPages(location, _resolve_env_vars(system.get("headers", {})))
    if source == feeds.DELIVERIES:
        start = datetime.fromisoformat(system["start"])
        return PagedDeliveries(
            fetch_page, start, overlap, readers=system.get("readers")
        )
    return PagedList(source, fetch_page, system.get("readers"))


def connectors_from_json(text: str) -> list[Connector]:
    """Build connectors from a JSON object with one entry per source system.

    Each entry's ``sources`` key maps source names to a database table, directory or URL. See the
    README for the other keys.
    """
    return [
        _build_connector(_SOURCES[name], location, system)
        for system in json.loads(text).values()
        for name, location in system["sources"].items()
    ]
