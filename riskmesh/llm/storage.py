"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.session import work_folder

# Up to this many narrow rows (an id and a number or two) go to every executor; that is about
# 100 MB once hashed. Anything larger is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: its lineage ends there."""
    path = work_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Marks a saved table of narrow rows for broadcasting if its counted rows permit it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
