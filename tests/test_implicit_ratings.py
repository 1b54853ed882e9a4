"""The stream that counts links in posts, against a plain loop over all posts."""

from datetime import datetime

from starlens.plans import streams
from tests.conftest import data_dir
from tests.oracle import assert_same

FIELDS = "post_id long, created_at timestamp, user_name string, text string"
START = datetime(2026, 1, 5)
# Made-up posts.
TEXTS = [
    "see (https://gitforge.example/a/b).", "https://gitforge.example/a/b/issues https://gitforge.example/a/b", "https://gitforge.example/a",
    "https://gitforge.example/a/... nothing", "x https://gitforge.example/A/b.c..", "https://gitforge.example/a/https://gitforge.example/x/y", "", "no link",
]
LINKS = [["a/b"], ["a/b"], [], [], ["A/b.c"], ["a/https", "x/y"], [], []]


def test_job_matches_reference_sql(spark):
    for folder in ("odd", "sf0.01"):
        assert assert_same(streams.stream_implicit_ratings(spark, data_dir(folder)), streams.STREAM_IMPLICIT_RATINGS_SQL, data_dir(folder)) > 0
