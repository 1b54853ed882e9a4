"""The catalog: the keyed table of labelled repositories.

The catalog is stored as an append-only write log (one row per write, ordered
by a unique ``seq``). Its current state keeps, for every ``url``, the write with
the highest ``seq``; the time a write carries plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(log: DataFrame, key: str | list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row with the largest ``order``.

    ``max_by`` is a partial aggregate, so a key written thousands of times is
    first reduced inside each map task and only one row per key and task is
    shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_latest")
    return log.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def current_catalog(log: DataFrame) -> DataFrame:
    """Current catalog row per url: ``url, owner, stars, label, seq`` as stored."""
    return latest_per_key(log, "url", "seq", ["url", "owner", "stars", "label", "seq"])


def read_catalog(spark, path: str) -> DataFrame:
    """Read a catalog write log stored as Parquet and resolve its current rows."""
    return current_catalog(spark.read.parquet(path))
