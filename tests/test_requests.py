"""Answers to single requests against plain loops and reference SQL."""

import random
from datetime import datetime

import pytest

from starlens.operators.requests import answer_requests, request_stars
from starlens.plans import recommendations as plans
from tests.conftest import data_dir
from tests.oracle import assert_same


def test_answers_match_a_plain_search_with_thousands_of_stars(spark):
    rng = random.Random(4)
    owners = ["hub"] * 6 + [" Hub", "ann", "bo", "cy", ""]
    catalog = [(f"u{k:05}", rng.choice(owners), rng.choice([0, 5, 5, 900, k]), rng.choice([1, 1, 1, 2, 3])) for k in range(6000)]
    by_rank = sorted(catalog, key=lambda row: (-row[2], row[0]))
    requests = [(1, "Ann"), (2, "hub "), (3, "nobody"), (4, "bo"), (5, "hub")]
    # The first requests have starred the top of every list, the last one nothing that is known.
    stars = {(1, row[0]) for row in by_rank[:3500]} | {(2, row[0]) for row in by_rank[:40]} | {(3, "u00007"), (3, "unknown"), (4, by_rank[0][0]), (5, "unknown")}
    expected = []
    for request_id, user in requests:
        own = {url for r, url in stars if r == request_id}
        for label in {row[3] for row in catalog if row[0] in own}:
            free = [row for row in by_rank if row[3] == label and row[0] not in own and row[1].strip().lower() != user.strip().lower()]
            expected += [(request_id, label, rank + 1, *row[:3]) for rank, row in enumerate(free[:5])]
    found = answer_requests(
        spark.createDataFrame(requests, "request_id long, user_name string"), spark.createDataFrame(sorted(stars), "request_id long, url string"),
        spark.createDataFrame(catalog, "url string, owner string, stars int, label int"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 20


def test_the_latest_fetch_of_a_page_counts(spark):
    at = [datetime(2026, 1, 5, hour) for hour in range(3)]
    url = lambda name: f'{{"url": "https://api.gitforge.example/repos/{name}"}}'
    pages = [
        (1, 1, 0, 200, at[0], f"[{url('a/old')}]"), (2, 1, 0, 200, at[1], f"[{url('a/b')}, 5, {{}}, {url('a/b')}]"), (3, 1, 0, 500, at[2], None),
        (4, 1, 1, 200, at[0], f"[{url('c/d')}]"), (5, 2, 0, 200, at[0], f"[{url('e/old')}]"), (6, 2, 0, 200, at[0], '{"message": "none"}'), (7, 3, 0, 200, at[0], None),
    ]
    found = request_stars(spark.createDataFrame(pages, "fetch_id long, request_id long, page_no int, status int, fetched_at timestamp, body string"))
    assert sorted(map(tuple, found.collect())) == [(1, "https://gitforge.example/a/b"), (1, "https://gitforge.example/c/d")]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_reference_sql(spark, folder):
    assert assert_same(plans.answer_star_requests(spark, data_dir(folder)), plans.ANSWER_STAR_REQUESTS_SQL, data_dir(folder)) > 0
