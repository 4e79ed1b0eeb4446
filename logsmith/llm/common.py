"""Helpers shared by the document operators."""

from __future__ import annotations

import uuid

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from logsmith.session import checkpoint_dir


ROW_GROUP_BYTES = 16 << 20  # a task that writes holds one in memory


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    What follows reads the files, so a lost executor costs no earlier stage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def squeezed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second bytes and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unsqueezed(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
