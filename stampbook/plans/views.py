"""Publish staging and transformation models as views that persist across sessions.

A view stores no data. A manifest in the warehouse records its model, source location and settings, and any later
session with the warehouse location can rebuild the query from it. Views therefore reflect newly loaded data and
need no metastore.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.models import cards, members, staging, tenant, timeline
from stampbook.operators.rows import compute_row_counts
from stampbook.plans.model import FrameRegistry
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.files import Location
from stampbook.sinks.tables import MissingTableError
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources.reading import resolve_source_location

PERSISTENT_VIEWS = {
    "dashboards_staging": {view.reads[0].name: view for view in staging.STAGING_VIEWS},
    "dashboards_transformation": {
        "user_brands": members.USER_BRANDS,
        "user_event_timeline": timeline.USER_EVENT_TIMELINE,
        "tenant_user_events": tenant.TENANT_USER_EVENTS,
        "lc_joins_create_delete": cards.JOIN_JOURNEY_LOG,
        "lc_links_create_delete": cards.LINK_JOURNEY_LOG,
    },
}
"""Models to publish as views, keyed by schema and view name."""


def publish_views(
    source_dir: str, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> None:
    """Validate the sources, then publish all views in a single manifest that supersedes any previous one."""
    for view in staging.STAGING_VIEWS:
        view.reads[0].read(warehouse.spark, source_dir)
    manifest = {
        "sources": resolve_source_location(warehouse.spark, source_dir),
        "settings": asdict(settings) | {"today": settings.today.isoformat()},
        "views": [
            (schema, name, view.name)
            for schema, views in PERSISTENT_VIEWS.items()
            for name, view in views.items()
        ],
    }
    (_folder(warehouse) / f"{len(_list_manifests(warehouse)) + 1:010d}.json").create(
        json.dumps(manifest, indent=1)
    )


def open_views(warehouse: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """Return all published views over the current source data, keyed by schema and name."""
    registry, models = _load_published_views(warehouse)
    return {key: registry[model] for key, model in models.items()}


def read_view(warehouse: Warehouse, schema: str, name: str) -> DataFrame:
    """Return one published view over the current source data."""
    registry, models = _load_published_views(warehouse)
    if (schema, name) not in models:
        raise MissingTableError(f"no view is named {schema}.{name}")
    return registry[models[schema, name]]


def describe_views(views: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Return the ``schema_name``, ``view_name``, ``column_count`` and ``row_count`` of each view."""
    view_stats = (
        F.struct(
            F.lit(schema).alias("schema_name"),
            F.lit(name).alias("view_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.col(f"{schema}_{name}").alias("row_count"),
        )
        for (schema, name), df in views.items()
    )
    return compute_row_counts({"_".join(key): df for key, df in views.items()}).select(
        F.inline(F.array(*view_stats))
    )


def _load_published_views(warehouse: Warehouse) -> tuple[FrameRegistry, dict]:
    if not (manifest_files := _list_manifests(warehouse)):
        raise MissingTableError(
            f"no views have been published at {_folder(warehouse).path}"
        )
    manifest = json.loads(max(manifest_files, key=lambda file: file.name).read_text())
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in manifest["settings"].items()
    }
    settings = Settings(**values | {"today": date.fromisoformat(values["today"])})
    views_by_name = {
        view.name: view
        for views in PERSISTENT_VIEWS.values()
        for view in views.values()
    }
    models = {
        (schema, name): views_by_name[model_name]
        for schema, name, model_name in manifest["views"]
    }
    return FrameRegistry(warehouse.spark, manifest["sources"], settings), models


def _folder(warehouse: Warehouse) -> Location:
    return warehouse.location("_views", "definitions")


def _list_manifests(warehouse: Warehouse) -> list[Location]:
    return _folder(warehouse).glob("*.json")
