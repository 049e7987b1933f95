"""Intermediate results, kept on shared storage so that they outlive any executor."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stampbook.sinks.files import Location, OwnFolder

_job_folder: ContextVar[Location | None] = ContextVar("job_folder", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A fresh folder under the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stampbook-"))
        shared = context.getCheckpointDir()
    return Location(spark, shared).new_folder(purpose)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[OwnFolder]:
    """A work folder that is removed when the block ends. Whatever must outlive it has to be stored elsewhere."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove, when the block ends, whatever ``materialize`` stored in it without being given a folder."""
    with scratch_folder(spark, "job") as folder:
        outer = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(outer)


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job store its result and remove its intermediates, which may hold more about people than the result."""

    @wraps(job)
    def run(spark: SparkSession, *arguments, **keywords) -> DataFrame:
        target = _job_folder.get() or create_scratch_folder(spark, job.__name__)
        with temporary_intermediates(spark):
            return materialize(job(spark, *arguments, **keywords), target)

    return run


def materialize(
    rows: DataFrame, folder: Location | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once and return them as read from Parquet: in ``folder``, the running job's, or a new one.

    This cuts the lineage, and gives the optimiser the true size when it chooses later joins. A filter on the columns
    ``partition_by`` then reads only the files that pass it.
    """
    spark = rows.sparkSession
    folder = folder or _job_folder.get()
    target = (
        folder.new_folder("rows") if folder else create_scratch_folder(spark, "rows")
    )
    rows.write.partitionBy(*partition_by).parquet(target.path)
    return spark.read.schema(rows.schema).parquet(target.path)
