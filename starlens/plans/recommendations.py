"""Suggestion jobs over the catalog write log and the suggestion requests.

Each job reads the landed tables of ``base_dir`` and returns one DataFrame.
The reference SQL beside a job states the same result in plain SQL over the
tables (DuckDB dialect); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import recommend as rec
from starlens.operators.requests import answer_requests, request_stars
from starlens.session import run_folder
from starlens.sources.catalog import current_catalog as resolve_catalog
from starlens.sources.tables import read_table


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current catalog rows resolved from ``catalog_log``."""
    log = read_table(spark, base_dir, "catalog_log").select("seq", "url", "owner", "stars", "label")
    return resolve_catalog(log)


def load_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.requesting_users(read_table(spark, base_dir, "star_requests").select("user_name"))


def current_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of every url in the catalog write log (highest seq wins)."""
    return load_catalog(spark, base_dir)


def recommend_top_per_label(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """For every requesting user and label of their own rows, the k most-starred rows of other owners."""
    recs = rec.recommend_per_label(load_catalog(spark, base_dir), load_users(spark, base_dir), k=k)
    return recs.select("user_name", "label", "rnk", "url", "owner", "stars")


def recommend_for_all_owners(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """The same suggestions precomputed for every owner of the catalog."""
    recs = rec.recommend_per_label(load_catalog(spark, base_dir), None, k=k)
    return recs.select("user_name", "label", "rnk", "url", "owner", "stars")


def user_repos_by_stars(spark: SparkSession, base_dir: str, cap: int = rec.PROFILE_CAP) -> DataFrame:
    """Each requesting user's own catalog rows by stars, at most ``cap``."""
    return rec.own_rows(load_catalog(spark, base_dir), load_users(spark, base_dir), cap)


def user_label_profile(spark: SparkSession, base_dir: str, cap: int = rec.PROFILE_CAP) -> DataFrame:
    """Distinct labels among each requesting user's first ``cap`` own rows, in first-seen order."""
    own = rec.own_rows(load_catalog(spark, base_dir), load_users(spark, base_dir), cap)
    return rec.label_profile(own)


def suggestion_list(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """Each requesting user's named suggestion list as the web page shows it."""
    recs = rec.recommend_per_label(load_catalog(spark, base_dir), load_users(spark, base_dir), k=k)
    return rec.suggestion_list(recs)


def answer_star_requests(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """Suggestions for every request from the stars fetched for it, stored for the web page and returned."""
    pages = read_table(spark, base_dir, "request_stars").select("fetch_id", "request_id", "page_no", "status", "fetched_at", "body")
    folder = run_folder(spark, "answers")
    request_stars(pages).write.parquet(f"{folder}/stars")
    requests = read_table(spark, base_dir, "star_requests").select("request_id", "user_name")
    answer_requests(requests, spark.read.parquet(f"{folder}/stars"), load_catalog(spark, base_dir), k).write.parquet(f"{folder}/suggestions")
    return spark.read.parquet(f"{folder}/suggestions")


def recommend_wide(spark: SparkSession, base_dir: str, k: int = rec.WIDE_K) -> DataFrame:
    """Wide variant: up to ``k`` candidates of other owners per profile label, by url, without stars."""
    recs = rec.recommend_per_label(
        load_catalog(spark, base_dir), load_users(spark, base_dir), k=k, order="url"
    )
    return recs.select("user_name", "label_rank", "label", "url", "owner")


def recommend_tokens_mode(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """Suggestions where any owner sharing a name token with the user counts as the user."""
    requests = read_table(spark, base_dir, "star_requests").select("user_name")
    recs = rec.recommend_tokens_mode(load_catalog(spark, base_dir), rec.token_users(requests), k=k)
    return recs.select("user_name", "label", "rnk", "url", "owner", "stars")


def owner_matches_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current catalog row whose owner shares a name token with a requesting user."""
    requests = read_table(spark, base_dir, "star_requests").select("user_name")
    return rec.owner_matches(load_catalog(spark, base_dir), rec.token_users(requests))


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: repositories, distinct owners, total and top stars of the current catalog."""
    return rec.catalog_summary(load_catalog(spark, base_dir), "label")


def suggestion_coverage(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """Per requesting user: own rows, profile labels and suggestions (zeros for users who get none)."""
    catalog = load_catalog(spark, base_dir)
    users = load_users(spark, base_dir)
    own = rec.own_rows(catalog, users)
    recs = rec.recommend_per_label(catalog, users, k=k)
    return rec.suggestion_coverage(users, own, recs)


def catalog_label_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per url of the catalog write log: writes, label changes between consecutive writes, first and current label."""
    log = read_table(spark, base_dir, "catalog_log").select("seq", "url", "label")
    return rec.label_churn(log)


# Reference SQL (DuckDB) over the landed tables, registered as views by name.

_CATALOG_CTE = """
cat AS (
  SELECT url, owner, stars, label, seq, lower(trim(owner)) AS owner_key
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM catalog_log)
  WHERE rn = 1
),
users AS (
  SELECT DISTINCT lower(trim(user_name)) AS user_name FROM star_requests
  WHERE lower(trim(user_name)) <> ''
),
own AS (
  SELECT u.user_name, c.url, c.owner, c.stars, c.label,
         row_number() OVER (PARTITION BY u.user_name ORDER BY c.stars DESC, c.url) AS rnk
  FROM users u JOIN cat c ON c.owner_key = u.user_name
),
profile AS (
  SELECT user_name, label, min(rnk) AS first_rank, count(*) AS n_rows
  FROM own WHERE rnk <= 1000 GROUP BY user_name, label
)"""

CURRENT_CATALOG_SQL = """
SELECT url, owner, stars, label, seq
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM catalog_log)
WHERE rn = 1
"""

RECOMMEND_TOP_PER_LABEL_SQL = f"""
WITH {_CATALOG_CTE},
ranked AS (
  SELECT p.user_name, p.label, c.url, c.owner, c.stars,
         row_number() OVER (PARTITION BY p.user_name, p.label ORDER BY c.stars DESC, c.url) AS rnk
  FROM profile p JOIN cat c ON c.label = p.label AND c.owner_key <> p.user_name
)
SELECT user_name, label, CAST(rnk AS INTEGER) AS rnk, url, owner, stars FROM ranked WHERE rnk <= 5
"""

USER_REPOS_BY_STARS_SQL = f"""
WITH {_CATALOG_CTE}
SELECT user_name, CAST(rnk AS INTEGER) AS rank, url, owner, stars, label FROM own WHERE rnk <= 1000
"""

USER_LABEL_PROFILE_SQL = f"""
WITH {_CATALOG_CTE}
SELECT user_name, label,
       CAST(row_number() OVER (PARTITION BY user_name ORDER BY first_rank) AS INTEGER) AS label_rank,
       CAST(n_rows AS INTEGER) AS n_rows
FROM profile
"""

SUGGESTION_LIST_SQL = f"""
WITH {_CATALOG_CTE},
labelled AS (
  SELECT user_name, label,
         row_number() OVER (PARTITION BY user_name ORDER BY first_rank) AS label_rank
  FROM profile
),
ranked AS (
  SELECT p.user_name, p.label, p.label_rank, c.url, c.stars,
         row_number() OVER (PARTITION BY p.user_name, p.label ORDER BY c.stars DESC, c.url) AS rnk
  FROM labelled p JOIN cat c ON c.label = p.label AND c.owner_key <> p.user_name
)
SELECT user_name,
       CAST(row_number() OVER (PARTITION BY user_name ORDER BY label_rank, rnk) AS INTEGER) AS position,
       regexp_replace(url, '^.*/', '') AS name, stars, label, url
FROM ranked WHERE rnk <= 5
"""

RECOMMEND_WIDE_SQL = f"""
WITH {_CATALOG_CTE},
labelled AS (
  SELECT user_name, label,
         row_number() OVER (PARTITION BY user_name ORDER BY first_rank) AS label_rank
  FROM profile
),
ranked AS (
  SELECT p.user_name, p.label_rank, p.label, c.url, c.owner,
         row_number() OVER (PARTITION BY p.user_name, p.label ORDER BY c.url) AS rnk
  FROM labelled p JOIN cat c ON c.label = p.label AND c.owner_key <> p.user_name
)
SELECT user_name, CAST(label_rank AS INTEGER) AS label_rank, label, url, owner FROM ranked WHERE rnk <= 100
"""

RECOMMEND_FOR_ALL_OWNERS_SQL = """
WITH cat AS (
  SELECT url, owner, stars, label, lower(trim(owner)) AS owner_key
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM catalog_log)
  WHERE rn = 1
),
own AS (
  SELECT owner_key AS user_name, label,
         row_number() OVER (PARTITION BY owner_key ORDER BY stars DESC, url) AS rnk
  FROM cat WHERE owner_key <> ''
),
profile AS (SELECT DISTINCT user_name, label FROM own WHERE rnk <= 1000),
ranked AS (
  SELECT p.user_name, p.label, c.url, c.owner, c.stars,
         row_number() OVER (PARTITION BY p.user_name, p.label ORDER BY c.stars DESC, c.url) AS rnk
  FROM profile p JOIN cat c ON c.label = p.label AND c.owner_key <> p.user_name
)
SELECT user_name, label, CAST(rnk AS INTEGER) AS rnk, url, owner, stars FROM ranked WHERE rnk <= 5
"""

_TOKEN_CTE = r"""
cat AS (
  SELECT url, owner, stars, label
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM catalog_log)
  WHERE rn = 1
),
users AS (
  SELECT DISTINCT lower(trim(user_name)) AS user_name FROM star_requests
  WHERE len(regexp_extract_all(lower(trim(user_name)), '[\p{L}\p{N}_]+')) > 0
),
user_tokens AS (
  SELECT DISTINCT user_name, unnest(regexp_extract_all(lower(user_name), '[\p{L}\p{N}_]+')) AS token FROM users
),
owner_tokens AS (
  SELECT DISTINCT owner, unnest(regexp_extract_all(lower(owner), '[\p{L}\p{N}_]+')) AS token
  FROM (SELECT DISTINCT owner FROM cat)
),
matches AS (
  SELECT DISTINCT u.user_name, o.owner FROM user_tokens u JOIN owner_tokens o ON u.token = o.token
)"""

OWNER_MATCHES_TOKENS_SQL = f"""
WITH {_TOKEN_CTE}
SELECT m.user_name, c.url, c.owner, c.stars, c.label FROM matches m JOIN cat c ON c.owner = m.owner
"""

RECOMMEND_TOKENS_MODE_SQL = f"""
WITH {_TOKEN_CTE},
own AS (
  SELECT m.user_name, c.label,
         row_number() OVER (PARTITION BY m.user_name ORDER BY c.stars DESC, c.url) AS rnk
  FROM matches m JOIN cat c ON c.owner = m.owner
),
profile AS (SELECT DISTINCT user_name, label FROM own WHERE rnk <= 1000),
ranked AS (
  SELECT p.user_name, p.label, c.url, c.owner, c.stars,
         row_number() OVER (PARTITION BY p.user_name, p.label ORDER BY c.stars DESC, c.url) AS rnk
  FROM profile p JOIN cat c ON c.label = p.label
  WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.user_name = p.user_name AND m.owner = c.owner)
)
SELECT user_name, label, CAST(rnk AS INTEGER) AS rnk, url, owner, stars FROM ranked WHERE rnk <= 5
"""

CATALOG_SUMMARY_SQL = """
WITH cat AS (
  SELECT url, owner, stars, label
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM catalog_log)
  WHERE rn = 1
)
SELECT label, count(*) AS repos, count(DISTINCT lower(trim(owner))) AS owners,
       CAST(sum(stars) AS BIGINT) AS total_stars, max(stars) AS top_stars
FROM cat GROUP BY label
"""

SUGGESTION_COVERAGE_SQL = f"""
WITH {_CATALOG_CTE},
ranked AS (
  SELECT p.user_name, row_number() OVER (PARTITION BY p.user_name, p.label ORDER BY c.stars DESC, c.url) AS rnk
  FROM profile p JOIN cat c ON c.label = p.label AND c.owner_key <> p.user_name
),
recs AS (SELECT user_name, count(*) AS n FROM ranked WHERE rnk <= 5 GROUP BY user_name),
own_counts AS (
  SELECT user_name, count(*) AS n_own_rows, count(DISTINCT label) AS n_labels FROM own WHERE rnk <= 1000 GROUP BY user_name
)
SELECT u.user_name, CAST(coalesce(o.n_own_rows, 0) AS BIGINT) AS n_own_rows,
       CAST(coalesce(o.n_labels, 0) AS BIGINT) AS n_labels, CAST(coalesce(r.n, 0) AS BIGINT) AS n_suggestions
FROM users u LEFT JOIN own_counts o ON o.user_name = u.user_name LEFT JOIN recs r ON r.user_name = u.user_name
"""

CATALOG_LABEL_CHURN_SQL = """
WITH ordered AS (
  SELECT url, seq, label, lag(label) OVER (PARTITION BY url ORDER BY seq) AS prev FROM catalog_log
)
SELECT url, count(*) AS n_writes,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> label THEN 1 ELSE 0 END) AS BIGINT) AS n_label_changes,
       arg_min(label, seq) AS first_label, arg_max(label, seq) AS current_label
FROM ordered GROUP BY url
"""

ANSWER_STAR_REQUESTS_SQL = f"""
WITH {_CATALOG_CTE.strip().rstrip(",")},
pages AS (
  SELECT DISTINCT ON (request_id, page_no) request_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM request_stars WHERE status = 200 ORDER BY request_id, page_no, fetched_at DESC, fetch_id DESC
),
items AS (
  SELECT request_id, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS item FROM pages WHERE json_type(body) = 'ARRAY'
),
starred AS (
  SELECT DISTINCT request_id,
         replace(json_extract_string(item, '$.url'), 'https://api.gitforge.example/repos', 'https://gitforge.example') AS url
  FROM items WHERE json_type(item, '$.url') = 'VARCHAR'
),
request_labels AS (SELECT DISTINCT request_id, label FROM starred JOIN cat USING (url)),
offered AS (
  SELECT p.request_id, p.label, c.url, c.owner, c.stars,
         row_number() OVER (PARTITION BY p.request_id, p.label ORDER BY c.stars DESC, c.url) AS rnk
  FROM request_labels p JOIN star_requests r USING (request_id) JOIN cat c USING (label)
  ANTI JOIN starred s ON s.request_id = p.request_id AND s.url = c.url
  WHERE c.owner_key <> lower(trim(r.user_name))
)
SELECT request_id, label, CAST(rnk AS INTEGER) AS rnk, url, owner, stars FROM offered WHERE rnk <= 5
"""
