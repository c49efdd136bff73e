"""Columns of vectors: which rows can be used, and their matrix inside a task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(lists: pd.Series, width: int = 0) -> np.ndarray:
    """Lists as rows of a matrix, short ones padded with zeros, ``width`` columns at least."""
    lengths = lists.map(len).to_numpy()
    out = np.zeros((len(lists), max(width, lengths.max())), lists.iloc[0].dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate(lists.to_numpy())
    return out


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """``id, vector`` and more columns of the rows with an id and a vector without NULL or non-finite components."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), *more)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN exceeds infinity
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def one_per_id(vectors: DataFrame) -> DataFrame:
    """One row of every id: the smallest, if several differ."""
    others = [c for c in vectors.columns if c != "id"]
    return vectors.groupBy("id").agg(F.min(F.struct(*others)).alias("row")).select("id", "row.*")
