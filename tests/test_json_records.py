"""Odd JSON in messages, dumps and pages. All texts are made up for the tests."""

from starlens.operators import collaborative as cf
from starlens.operators.crawl import dump_records, listing_repos, starred_repos, trending_repos
from starlens.plans.ingest import scan_daily_dumps_inferred


def test_one_repeated_key_keeps_the_dump(spark):
    body = '[{"url": "a", "stars": 1}, {"url": "b", "url": "c", "stars": 2}]'
    dumps = spark.createDataFrame([(1, None, "f", body), (2, None, "g", '{"url": "a"}')], "dump_id long, dump_date date, file_name string, body string")
    records, bad = dump_records(dumps)
    assert [(r.pos, r.stars) for r in records.orderBy("pos").collect()] == [(0, 1), (1, 2)]
    assert [r.dump_id for r in bad.collect()] == [2]


def test_elements_that_are_no_objects_leave_the_others_alone(spark):
    bodies = [
        '[{"url": "a", "owner": {"login": "o"}, "author": "o", "stars": 7, "stargazers_count": 7.9}, 5, "x", null, ["y"]]',
        '["{\\"url\\": \\"spelt\\"}", {"url": "c"}]', '[{"url": "a"}] tail', "[]", "5", "",
    ]
    expected = [(0, pos, url) for pos, url in enumerate(["a", None, None, None, None])] + [(1, 0, None), (1, 1, "c")]
    rows = [(k, 1, kind, 200, 0, "u", body) for kind in ("listing", "trending", "starred") for k, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "response_id long, crawl_id long, kind string, status int, page_no int, user_name string, body string")
    for found in (listing_repos(pages), trending_repos(pages), starred_repos(pages)):
        assert sorted(((r.response_id, r.pos, r.url) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert [r.stars for r in trending_repos(pages).where("url = 'a'").collect()] == [7] == [r.stars for r in starred_repos(pages).where("url = 'a'").collect()]
    dumps = spark.createDataFrame([(k, None, "f", body) for k, body in enumerate(bodies)], "dump_id long, dump_date date, file_name string, body string")
    records, bad = dump_records(dumps)
    assert sorted((r.dump_id, r.pos, r.url) for r in records.collect()) == sorted((k, pos, url or "") for k, pos, url in expected)
    assert sorted(r.dump_id for r in bad.collect()) == [2, 4, 5]


def test_inferred_keys_may_be_named_like_the_position(spark, tmp_path):
    body = '[{"url": "a", "pos": 3, "dump_id": 4, "Lang": "x"}, 5, {"url": "b", "url": "c", "stars": 2}]'
    spark.createDataFrame([(1, body)], "dump_id long, body string").write.parquet(f"{tmp_path}/daily_dumps.parquet")
    found = scan_daily_dumps_inferred(spark, str(tmp_path))
    found.write.parquet(f"{tmp_path}/out")
    assert found.columns == ["dump_id", "pos", "url", "owner", "readme", "stars", "Lang"]
    assert [(r.pos, r.url, r.stars, r.Lang) for r in found.orderBy("pos").collect()] == [(0, "a", None, "x"), (1, None, None, None), (2, "c", 2, None)]


def test_an_object_is_no_listing_page(spark):
    rows = [(1, 1, "listing", 200, 0, '{"message": "ok"}'), (2, 1, "listing", 200, 1, '[{"url": "u", "owner": {"login": "o"}}]')]
    pages = spark.createDataFrame(rows, "response_id long, crawl_id long, kind string, status int, page_no int, body string")
    assert [(r.response_id, r.url, r.owner) for r in listing_repos(pages).collect()] == [(2, "u", "o")]


def test_split_does_not_depend_on_partitions(spark):
    rows = [(k % 7, k % 11, float(k % 3)) for k in range(2000)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    one, other = (sorted(map(tuple, cf.split_ratings(ratings.repartition(n)).collect())) for n in (2, 16))
    assert one == other and len(one) == 2000
    assert 0.7 < sum(row[-1] == "train" for row in one) / 2000 < 0.9
