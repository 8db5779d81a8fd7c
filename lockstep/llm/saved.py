"""Persist fitted models as Parquet tables on any file system Spark can access. Only data is stored, never code."""

import io
import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lockstep.options import require
from lockstep.sources.tables import write_table

_PART_BYTES = 1 << 20


def save_model(
    spark: SparkSession,
    path: str,
    model_type: str,
    settings: Mapping,
    arrays: Mapping[str, np.ndarray],
) -> None:
    """Create or overwrite the model table at `path`. `model_type` identifies the model class and feature version."""
    archive = io.BytesIO()
    np.savez_compressed(archive, settings=json.dumps(settings), **arrays)
    content = archive.getvalue()
    parts = [
        content[start : start + _PART_BYTES]
        for start in range(0, len(content), _PART_BYTES)
    ]
    table = pa.table(
        {"kind": [model_type] * len(parts), "part": range(len(parts)), "content": parts}
    )
    write_table(spark.createDataFrame(table), path)


def load_model(
    spark: SparkSession, path: str, model_type: str
) -> tuple[dict, dict[str, np.ndarray]]:
    """Load the settings and arrays written by `save_model`. Raise an error if the model type does not match."""
    df = spark.read.parquet(path)
    require(
        df.columns == ["kind", "part", "content"] and df.first().kind == model_type,
        f"{path} holds no {model_type}",
    )
    parts = df.toArrow().sort_by("part")["content"].to_pylist()
    arrays = dict(np.load(io.BytesIO(b"".join(parts))))
    return json.loads(arrays.pop("settings").item()), arrays
