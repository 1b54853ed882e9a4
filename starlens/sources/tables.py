"""Access to the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Projection and filters written after this call reach the Parquet scan
    (column pruning and pushed filters), so callers select only what they use.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


#: Keys that `without_copies` broadcasts at most; they take about 100 MB in a task.
BROADCAST_KEYS = 2_000_000


def without_copies(rows: DataFrame, key: str, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Different rows of a table whose copies have equal ``key`` values.

    Few rows are stored twice, so the repeated keys are found from the key
    column alone and only their rows are shuffled, not all texts. Repeated
    keys beyond ``broadcast_keys`` make Spark join them with shuffled rows. Rows
    without a key are compared with each other.
    """
    repeated = rows.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_repeated")
    if repeated.limit(broadcast_keys + 1).count() <= broadcast_keys:
        repeated = F.broadcast(repeated)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    copies = rows.join(repeated, same, "left_semi").repartition(key).distinct()
    return rows.join(repeated, same, "left_anti").unionByName(copies)
