"""Model definitions: DataFrame transformations with their input tables and settings."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stampbook.settings import DEFAULTS, Settings
from stampbook.sources.reading import Source


@dataclass(frozen=True, eq=False)
class Model:
    """A transformation whose ``build`` takes one DataFrame per ``reads`` entry and the named ``settings`` as kwargs."""

    name: str
    build: Callable[..., DataFrame]
    reads: tuple["Source | Model", ...]
    settings: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False, kw_only=True)
class View(Model):
    """A model that is not published as a table. A ``shared`` view is materialized once per build if several marts read it.

    Set ``split_by`` to the columns that consumers filter on. The view is then always materialized, partitioned by them.
    """

    shared: bool = False
    split_by: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False, kw_only=True)
class Mart(Model):
    """A model that is published as ``schema.table`` and fully refreshed by every build.

    Marts with a ``date`` column are partitioned by month. A backfill reports the monthly sum of the ``control`` column.
    Set ``summary=False`` for a dated mart that grows with the fact data, so each month is written by multiple tasks.
    """

    schema: str
    table: str
    control: str | None = None
    summary: bool = True


def get_upstream(model: Source | Model) -> list[Source | Model]:
    """Return a model's direct and transitive dependencies in topological order."""
    if isinstance(model, Source):
        return []
    return list(
        dict.fromkeys(
            node for parent in model.reads for node in (*get_upstream(parent), parent)
        )
    )


def with_ancestors(marts: Iterable[Mart]) -> list[Mart]:
    """Return the given marts and their upstream marts in topological order."""
    nodes = (node for mart in marts for node in (*get_upstream(mart), mart))
    return list(dict.fromkeys(node for node in nodes if isinstance(node, Mart)))


@dataclass
class FrameRegistry:
    """Resolves any source or model to its lazy DataFrame for one source directory: ``registry[model]``.

    Assigning an entry, such as a mart's published table, overrides that input for models resolved afterwards.
    """

    spark: SparkSession
    source_dir: str
    settings: Settings = DEFAULTS
    _known: dict[Source | Model, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def __getitem__(self, node: Source | Model) -> DataFrame:
        if node not in self._known:
            self._known[node] = self._define(node)
        return self._known[node]

    def __setitem__(self, node: Source | Model, rows: DataFrame) -> None:
        self._known[node] = rows

    def _define(self, node: Source | Model) -> DataFrame:
        if isinstance(node, Source):
            return node.read(self.spark, self.source_dir)
        kwargs = {name: getattr(self.settings, name) for name in node.settings}
        return node.build(*(self[parent] for parent in node.reads), **kwargs)
