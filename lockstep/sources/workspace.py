"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept here survives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from lockstep.functions.sql import aliased_exprs

_WORKING_FOLDER: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="lockstep-")
    if current_folder is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the current working folder or the checkpoint folder."""
    parent = _WORKING_FOLDER.get() or f"{get_checkpoint_folder(spark)}/lockstep"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def working_in(folder: str) -> Iterator[None]:
    """Scope this thread's new staging paths to `folder`, so they can be identified once the work is done."""
    token = _WORKING_FOLDER.set(folder)
    try:
        yield
    finally:
        _WORKING_FOLDER.reset(token)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame and truncate its lineage, so downstream consumers do not recompute it."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, **options: str) -> DataFrame:
    """Like `checkpointed`, but write Parquet with the given `options`, so Spark plans joins with accurate sizes."""
    path = make_staging_path(rows.sparkSession, "stage")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_and_count(rows: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Return the staged rows and the number matching `condition`, counted during the write to avoid an extra job."""
    observation = Observation()
    return (
        staged(
            rows.observe(observation, *aliased_exprs(found=f"count_if({condition})"))
        ),
        observation.get["found"],
    )


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the rows and an Observation of the named aggregates, available after the write. Keep the metrics small."""
    observation = Observation()
    return rows.observe(observation, *aliased_exprs(**aggregates)), observation
