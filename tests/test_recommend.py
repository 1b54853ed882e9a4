import pytest
from pyspark.sql import functions as F

from starlens.operators import recommend as rec
from starlens.plans import recommendations as plans
from starlens.sources.catalog import current_catalog
from tests.conftest import data_dir
from tests.oracle import assert_same

# Made-up catalog rows and owner names for the test.
CATALOG = [
    ("a1", "ann", 10, 0), ("a2", "ann", 99, 1), ("b1", "bob", 50, 0), ("b2", "bob", 40, 0),
    ("b3", "bob", 40, 0), ("c1", "cy", 30, 0), ("c2", "cy", 20, 0), ("c3", "cy", 5, 0),
    ("c4", "cy", 60, 1), ("c5", "cy", 80, 2), ("d1", "Ann-Lee", 70, 1),
]
SCHEMA = "url string, owner string, stars int, label int"


def users(spark, *names):
    return rec.requesting_users(spark.createDataFrame([(n,) for n in names], "user_name string"))


def urls_for(df, user):
    rows = df.where(F.col("user_name") == user).orderBy("label_rank", "rnk").collect()
    return [r.url for r in rows]


def test_exact_mode_orders_labels_by_first_seen_and_candidates_by_stars(spark):
    cat = spark.createDataFrame(CATALOG, SCHEMA)
    recs = rec.recommend_per_label(cat, users(spark, "ann", " BOB ", "nobody"))
    assert urls_for(recs, "ann") == ["d1", "c4", "b1", "b2", "b3", "c1", "c2"]
    assert urls_for(recs, "bob") == ["c1", "c2", "a1", "c3"]
    assert urls_for(recs, "nobody") == []


def test_tokens_mode_excludes_every_matching_owner(spark):
    cat = spark.createDataFrame(CATALOG, SCHEMA)
    recs = rec.recommend_tokens_mode(cat, rec.token_users(spark.createDataFrame([("ann",)], "user_name string")))
    assert urls_for(recs, "ann") == ["c4", "b1", "b2", "b3", "c1", "c2"]


def test_upsert_moves_a_row_to_its_new_owner(spark):
    log = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(CATALOG)] + [(100, "a2", "bob", 99, 1)],
        "seq long, url string, owner string, stars int, label int",
    )
    recs = rec.recommend_per_label(current_catalog(log), users(spark, "ann"))
    assert urls_for(recs, "ann") == ["b1", "b2", "b3", "c1", "c2"]


def test_empty_and_blank_users_are_ignored(spark):
    cat = spark.createDataFrame(CATALOG, SCHEMA)
    assert rec.recommend_per_label(cat, users(spark, "", "   ")).count() == 0


def test_pruned_candidates_equal_naive_join(spark):
    """Pruning candidates per (label, owner) and per label gives the unpruned answer."""
    import random

    rnd = random.Random(7)
    owners = ["hot"] * 40 + [f"o{i}" for i in range(30)]
    rows = [(f"u{i:03d}", rnd.choice(owners), rnd.randint(0, 20), rnd.randint(0, 3)) for i in range(400)]
    cat = spark.createDataFrame(rows, SCHEMA)
    us = users(spark, "hot", "o1", "o2", "o7")
    got = rec.recommend_per_label(cat, us).select("user_name", "label", "rnk", "url").collect()
    keyed = cat.withColumn("owner_key", F.lower(F.trim("owner")))
    profile = rec.label_profile(rec.own_rows(keyed, us))
    naive = rec.top_n(
        profile.join(keyed, "label").where(F.col("owner_key") != F.col("user_name")),
        ["user_name", "label"], rec.by_stars(), 5, "rnk",
    ).select("user_name", "label", "rnk", "url").collect()
    assert sorted(got) == sorted(naive)


@pytest.mark.parametrize("order", ["stars", "url"])
def test_first_rows_of_others_with_missing_values(spark, order):
    import random

    rnd = random.Random(3)
    # Made-up rows: many of one owner, some without an owner, label or stars, one without a url.
    owners = ["hot", " Hot"] * 20 + [None, "", " "] + [f"o{i}" for i in range(9)]
    rows = [(f"u{i:03d}" if i else None, rnd.choice(owners), rnd.choice([None, *range(9)]), rnd.choice([None, 0, 0, 1])) for i in range(300)]
    cat = spark.createDataFrame(rows, SCHEMA)
    order_cols = rec.by_stars() if order == "stars" else rec.by_url()
    keyed = rec.with_owner_key(cat)
    for us in (users(spark, "hot", "o1", "o2"), None):
        profile = rec.label_profile(rec.own_rows(keyed, us))
        pairs = profile.join(rec.label_candidates(keyed, 4, order_cols), "label").where("owner_key != user_name")
        want = rec.top_n(pairs, ["user_name", "label"], order_cols, 4, "rnk")
        got = rec.recommend_per_label(cat, us, k=4, order=order)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))


def test_pairs_of_users_and_candidates_are_not_sorted(spark):
    plan = plans.recommend_wide(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan[: plan.index("Join Inner")]
    assert "Window" not in above_join and "Sort" not in above_join


def test_suggestion_list_names_and_positions(spark):
    cat = spark.createDataFrame(CATALOG + [("https://h.example/o/r", "zed", 1, 2)], SCHEMA)
    out = rec.suggestion_list(rec.recommend_per_label(cat, users(spark, "ann")))
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 8))
    assert rows[0].name == "d1"


def test_plan_has_no_python_or_cartesian_product(spark):
    df = plans.recommend_top_per_label(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.current_catalog, plans.CURRENT_CATALOG_SQL),
        (plans.recommend_top_per_label, plans.RECOMMEND_TOP_PER_LABEL_SQL),
        (plans.user_repos_by_stars, plans.USER_REPOS_BY_STARS_SQL),
        (plans.user_label_profile, plans.USER_LABEL_PROFILE_SQL),
        (plans.suggestion_list, plans.SUGGESTION_LIST_SQL),
        (plans.recommend_wide, plans.RECOMMEND_WIDE_SQL),
        (plans.recommend_for_all_owners, plans.RECOMMEND_FOR_ALL_OWNERS_SQL),
        (plans.owner_matches_tokens, plans.OWNER_MATCHES_TOKENS_SQL),
        (plans.recommend_tokens_mode, plans.RECOMMEND_TOKENS_MODE_SQL),
        (plans.catalog_summary, plans.CATALOG_SUMMARY_SQL),
        (plans.suggestion_coverage, plans.SUGGESTION_COVERAGE_SQL),
        (plans.catalog_label_churn, plans.CATALOG_LABEL_CHURN_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    base = data_dir(folder)
    assert assert_same(job(spark, base), sql, base) > 0


def test_label_churn_counts_changes_between_consecutive_writes(spark):
    log = spark.createDataFrame(
        [(1, "u", 3), (2, "u", 3), (3, "u", 5), (4, "u", 3), (5, "v", 1)], "seq long, url string, label int"
    )
    got = {r.url: tuple(r)[1:] for r in rec.label_churn(log).collect()}
    assert got == {"u": (4, 2, 3, 3), "v": (1, 0, 1, 1)}


def test_tokens_mode_equals_brute_force_with_heavy_sharing(spark):
    import random
    import re

    rnd = random.Random(11)
    # Made-up owner names that share tokens heavily.
    parts = ["ann", "lee", "bo", "cy", "dan", "eve"]
    owners = [f"{rnd.choice(parts)}-{rnd.choice(parts)}{'' if rnd.random() < 0.5 else str(rnd.randint(1, 3))}" for _ in range(40)]
    rows = [(f"u{i:04d}", rnd.choice(owners), rnd.randint(0, 30), rnd.randint(0, 2)) for i in range(600)]
    requests = ["ann", "LEE ", "bo-cy", "zed", "eve3"]
    cat = spark.createDataFrame(rows, SCHEMA)
    got = rec.recommend_tokens_mode(cat, rec.token_users(spark.createDataFrame([(u,) for u in requests], "user_name string")))
    got = sorted((r.user_name, r.label, r.rnk, r.url) for r in got.collect())

    def tokens(x):
        return set(re.findall(r"[^\W]+", x.lower()))

    expected = []
    for raw in requests:
        user = raw.strip().lower()
        ut = tokens(user)
        mine = sorted((r for r in rows if tokens(r[1]) & ut), key=lambda r: (-r[2], r[0]))[:1000]
        for label in sorted({r[3] for r in mine}):
            others = sorted((r for r in rows if r[3] == label and not tokens(r[1]) & ut), key=lambda r: (-r[2], r[0]))[:5]
            expected += [(user, label, i + 1, r[0]) for i, r in enumerate(others)]
    assert got == sorted(expected)


def test_rank_within_equals_row_number(spark):
    import random

    rnd = random.Random(5)
    rows = [(f"u{i:05d}", rnd.choice([0, 0, 0, 0, 1, 2]), rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "url string, label int, stars int")
    got = sorted(tuple(r) for r in rec.rank_within(df, "label", rec.by_stars(), "pos", 7).select("url", "pos").collect())
    want = sorted(tuple(r) for r in rec.top_n(df, ["label"], rec.by_stars(), 10**9, "pos").select("url", "pos").collect())
    assert got == want
