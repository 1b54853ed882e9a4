"""Jobs that meet at fixed places: snapshots, topics, catalogs with their labeller, suggestion lists."""

import pyarrow.parquet as pq
from starlens.operators import recommend as rec
from starlens.plans import ingest
from starlens.session import fixed_place
from starlens.sources.topics import DERIVED_MESSAGE
from tests.conftest import data_dir


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_later_runs_replace_the_snapshot_and_append_to_the_topic(spark):
    base = data_dir("odd")
    first = ingest.ingest_training_corpus(spark, base)
    assert rows(first) == rows(ingest.ingest_training_corpus(spark, base)) and first.count()
    sent = ingest.ingest_daily_trending(spark, base)
    topic = spark.read.schema(DERIVED_MESSAGE).parquet(fixed_place(spark, base, "topics")).where("topic = 'daily-repos'")
    before, n = topic.count(), sent.count()
    assert rows(ingest.ingest_daily_trending(spark, base)) == rows(sent)
    spark.catalog.refreshByPath(fixed_place(spark, base, "topics"))
    assert spark.read.schema(DERIVED_MESSAGE).parquet(fixed_place(spark, base, "topics")).where("topic = 'daily-repos'").count() == before + n
