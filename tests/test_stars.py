"""Suggestions learnt from stars, and predictions for given pairs."""

from collections import defaultdict

import numpy as np

from starlens.operators.stars import fit_stars, number_values, suggest_unstarred


def factors(frame):
    return {row.id: np.array(row.features, np.float32) for row in frame.collect()}


def test_suggestions_match_all_dot_products(spark):
    # Made-up stars: one user has nearly everything, and twins share their factors, which makes ties.
    stars = {(f"u{k}", f"r{j}") for k in range(30) for j in range(60) if (k * j) % 7 == 1} | {("all", f"r{j}") for j in range(58)} | {(f"u{k}", twin) for k in (1, 2, 3) for twin in ("twin-a", "twin-b")}
    named = spark.createDataFrame(sorted(stars), "user_name string, url string")
    users, repos = number_values(named, "user_name", "user_id"), number_values(named, "url", "item_id")
    user_ids, repo_ids = ({row[1]: row[0] for row in table.collect()} for table in (users, repos))
    assert sorted(user_ids.values()) == list(range(1, 1 + len({user for user, _ in stars}))) and sorted(repo_ids, key=repo_ids.get) == sorted(repo_ids)
    ids = spark.createDataFrame([(user_ids[user], repo_ids[url]) for user, url in stars], "user_id int, item_id int")
    model = fit_stars(ids)
    for n in (3, 10):
        lists = defaultdict(list)
        for row in suggest_unstarred(model, ids, users, repos, n).collect():
            lists[row.user_name].append((row["rank"], row.url, row.score))
        of_user, of_repo = factors(model.userFactors), factors(model.itemFactors)
        for user, user_id in user_ids.items():
            scores = {url: float(of_user[user_id] @ of_repo[repo_id]) for url, repo_id in repo_ids.items() if (user, url) not in stars}
            got = sorted(lists[user])
            assert [rank for rank, _, _ in got] == list(range(1, min(n, len(scores)) + 1))
            assert all(abs(scores[url] - score) < 1e-5 for _, url, score in got)
            assert np.allclose(sorted(scores.values(), reverse=True)[:n], [score for _, _, score in got], atol=1e-5)
            assert got == sorted(got, key=lambda x: (-x[2], x[1]))
