"""Columns of vectors: which can be compared, and their rows as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for a vector whose components are all finite numbers; false for null."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(F.col(vector).cast("array<double>"), number), F.lit(False))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row of doubles for each vector; zeros follow the components of shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    width = int(lengths.max(initial=0))
    if len(values) == width * len(lengths):
        return values.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width))
    starts = np.cumsum(lengths) - lengths
    rows[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(starts, lengths)] = values
    return rows


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
