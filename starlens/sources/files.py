"""JSON and text files at the edges of the system.

Crawled pages and daily dumps arrive as JSON arrays, corpora are exchanged
as JSON Lines, and rating and README files as plain text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.sources.versions import current_version, list_version, new_version

REPO_RECORD = "url string, owner string, readme string, stars int"


def scan_json_corpus(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """One row per element of JSON array files, with the schema inferred; absent fields are null."""
    return spark.read.option("multiLine", multi_line).json(path)


def scan_json_typed(spark: SparkSession, path: str, schema: str = REPO_RECORD, multi_line: bool = True) -> DataFrame:
    """JSON array files under a fixed schema: extra fields ignored, absent strings '' and absent stars 0."""
    df = spark.read.schema(schema).option("multiLine", multi_line).json(path)
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    numbers = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("int", "bigint")]
    return df.fillna("", subset=strings).fillna(0, subset=numbers)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files (column ``value``)."""
    return spark.read.text(path)


def write_json_snapshot(df: DataFrame, place: str) -> None:
    """Replace the JSON Lines snapshot of a place (one object per line, splittable) once the new one is complete."""
    version = new_version(place)
    df.write.json(version)
    list_version(df.sparkSession, place, version)


def read_json_snapshot(spark: SparkSession, place: str, schema: str) -> DataFrame:
    """The snapshot that a place holds now."""
    return spark.read.schema(schema).json(current_version(spark, place))


#: Stored bytes of small files that give a scan one more task, beyond one for each core.
TASK_BYTES = 8 << 20


def pack_small_files(table: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The rows of a file-backed ``table``, with many small files to a task.

    Spark plans a scan as if opening a file cost as much as reading 4 MB, so
    thousands of small files become thousands of tasks of a few rows each, and
    as many files where the result is written. Here the stored size sets the
    number of tasks. Nothing is shuffled, and large files keep their own tasks.
    """
    stored = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return table.coalesce(max(table.sparkSession.sparkContext.defaultParallelism, stored // task_bytes))
