"""Ingest jobs: from landed crawler responses and daily dumps to corpora and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.jsonfields import RECORD, array_objects, as_int64, as_string
from starlens.functions.text import clean_readme, clean_readme_joined
from starlens.functions.urls import readme_api_url, repo_name, web_url
from starlens.operators import crawl
from starlens.operators.messages import DAILY_TOPIC, STARRED_TOPIC
from starlens.session import fixed_place
from starlens.sources.files import REPO_RECORD, read_json_snapshot, write_json_snapshot
from starlens.sources.tables import read_table
from starlens.sources.topics import publish_derived

CORPUS_SCHEMA = "url string, owner string, readme string"


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def listing_repos(spark: SparkSession, base_dir: str, pages: int = crawl.DEFAULT_PAGES) -> DataFrame:
    """url and owner of every item on the successful listing pages among the first ``pages`` attempts."""
    return crawl.listing_repos(responses(spark, base_dir), pages)


def trending_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """url, owner and stars of every item on successful trending pages."""
    return crawl.trending_repos(responses(spark, base_dir))


def starred_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 100 stars from each user's first starred page, as web URLs owned by that user."""
    return crawl.starred_repos(responses(spark, base_dir)).drop("api_url")


def next_page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow-up page URL of every listing response."""
    return crawl.next_page_links(responses(spark, base_dir))


def decode_readme_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payload fields and decoded text of every successful README response."""
    return crawl.readme_payloads(responses(spark, base_dir))


def clean_readmes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded README text cleaned into lower-case words (newlines separate words)."""
    payloads = crawl.readme_payloads(responses(spark, base_dir))
    return payloads.select("response_id", clean_readme(F.col("plaincontent")).alias("readme"))


def clean_readmes_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded README text cleaned the training way: words fuse across deleted line feeds."""
    payloads = crawl.readme_payloads(responses(spark, base_dir))
    return payloads.select("response_id", clean_readme_joined(F.col("plaincontent")).alias("readme"))


def repo_url_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """README API URL, web URL and short name of every repository URL in the corpus or catalog."""
    urls = (
        read_table(spark, base_dir, "corpus_repos").select("url")
        .unionByName(read_table(spark, base_dir, "catalog_log").select("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
    return urls.select(
        "url",
        readme_api_url(F.col("url")).alias("readme_url"),
        web_url(F.col("url")).alias("web_url"),
        repo_name(F.col("url")).alias("name"),
    )


def ingest_training_corpus(
    spark: SparkSession, base_dir: str, pages: int = crawl.DEFAULT_PAGES, place: str | None = None
) -> DataFrame:
    """Build the training corpus from listing pages and README responses.

    Listed repositories get their cleaned README; the result replaces the JSON
    Lines snapshot at ``place`` (the data folder's fixed one by default), which is read back and returned (url, owner, readme).
    """
    resp = responses(spark, base_dir)
    listed = crawl.listing_repos(resp, pages).select("url", "owner")
    corpus = crawl.attach_readme(listed, resp).select("url", "owner", "readme")
    place = place or fixed_place(spark, base_dir, "training-corpus")
    write_json_snapshot(corpus, place)
    return read_json_snapshot(spark, place, CORPUS_SCHEMA)


def _publish(repos: DataFrame, source: str, topic: str, sink: str) -> DataFrame:
    """Publish repositories (``source``, pos, ts, url, owner, readme, stars) and return what the topic then holds of them."""
    value = crawl.encode_message(F.col("url"), F.col("owner"), F.col("readme"), F.col("stars"))
    sent = publish_derived(repos.select(F.col(source).alias("source_id"), "pos", "ts", "url", "owner", value.alias("value")), topic, sink)
    sent = sent.withColumn("record", F.from_json("value", REPO_RECORD))
    return sent.select(F.col("source_id").alias(source), "pos", "topic", "url", "owner", "record.readme", "record.stars", "value")


def _with_fetch_time(repos: DataFrame, resp: DataFrame) -> DataFrame:
    return repos.join(resp.select("response_id", F.col("fetched_at").alias("ts")).distinct(), "response_id")


def ingest_daily_trending(spark: SparkSession, base_dir: str, topics: str | None = None) -> DataFrame:
    """Enrich trending repositories with cleaned READMEs and publish them on ``daily-repos``."""
    resp = responses(spark, base_dir)
    trending = crawl.trending_repos(resp).withColumn("stars", F.coalesce(F.col("stars"), F.lit(0)))
    enriched = crawl.attach_readme(_with_fetch_time(trending, resp), resp)
    published = _publish(enriched, "response_id", DAILY_TOPIC, topics or fixed_place(spark, base_dir, "topics"))
    return published.select("topic", "url", "owner", "readme", "stars", "value")


def publish_user_stars(
    spark: SparkSession, base_dir: str, cap: int = crawl.STARRED_CAP, topics: str | None = None
) -> DataFrame:
    """Publish up to ``cap`` starred repositories per fetch, owned by the starring user, on ``user-starred-repos``.

    A star without any README response is published with an empty README; one
    whose README cannot be decoded is dropped.
    """
    resp = responses(spark, base_dir)
    stars = crawl.starred_repos(resp, cap).withColumn("stars", F.coalesce(F.col("stars"), F.lit(0)))
    enriched = crawl.attach_readme(_with_fetch_time(stars, resp), resp, url_col="api_url", keep_missing=True)
    published = _publish(enriched, "response_id", STARRED_TOPIC, topics or fixed_place(spark, base_dir, "topics"))
    return published.select("response_id", "pos", F.col("owner").alias("user_name"), "topic", "url", "owner", "readme", "stars", "value")


def publish_daily_dumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one ``daily-repos`` message per record of every daily dump that is a JSON array.

    Dumps that are not JSON arrays are written to a quarantine folder.
    """
    dumps = read_table(spark, base_dir, "daily_dumps").select("dump_id", "dump_date", "file_name", "body")
    records, quarantined = crawl.dump_records(dumps)
    quarantined.write.mode("append").parquet(fixed_place(spark, base_dir, "dump-quarantine"))
    dated = records.join(dumps.select("dump_id", F.col("dump_date").cast("timestamp").alias("ts")), "dump_id")
    published = _publish(dated, "dump_id", DAILY_TOPIC, fixed_place(spark, base_dir, "topics"))
    return published.select("dump_id", "pos", "topic", "url", "owner", "readme", "stars", "value")


def scan_daily_dumps_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every daily dump that is a JSON array, schema inferred from the data.

    The element schema is inferred with a distributed ``schema_of_variant_agg``
    over all elements (one small result), then every element is read under
    it. url, owner, readme and stars come first; other keys found in the data
    follow as nullable columns. Absent or null fields stay null.
    """
    dumps = read_table(spark, base_dir, "daily_dumps").select("dump_id", "body")
    items = dumps.select("dump_id", F.posexplode(array_objects(F.col("body"))).alias("pos", "text"))
    # An element with a repeated key is no variant: its other keys stay null, its record is read by itself.
    items = items.select("dump_id", "pos", F.try_parse_json("text").alias("item"), F.from_json("text", RECORD).alias("record"))
    inferred = items.agg(F.schema_of_variant_agg("item").alias("s")).first()
    extra = _extra_fields(inferred["s"] if inferred else None, ["dump_id", "pos", "url", "owner", "readme", "stars"])
    cols = [
        "dump_id",
        F.col("pos").cast("int").alias("pos"),
        *(as_string(F.col(f"record.{name}")).alias(name) for name in ("url", "owner", "readme")),
        as_int64(F.col("record.stars")).alias("stars"),
    ]
    for name, dtype in extra:
        escaped = name.replace("'", "\\'")
        cols.append(F.try_variant_get(F.col("item"), f"$['{escaped}']", dtype).alias(name))
    return items.select(*cols)


def _extra_fields(object_schema: str | None, known: list[str]) -> list[tuple[str, str]]:
    """Top-level (name, Spark type) pairs of an ``OBJECT<...>`` schema, except names that differ from another or from ``known`` only in case.

    Nested objects and values of mixed types are read as VARIANT; always-null
    fields as strings.
    """
    if not object_schema or not object_schema.startswith("OBJECT<"):
        return []
    body = object_schema[len("OBJECT<"):-1]
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(body):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(body[start:i])
            start = i + 1
    if body[start:].strip():
        fields.append(body[start:])
    out, taken = [], {name.lower() for name in known}
    for field in fields:
        name, _, dtype = field.strip().partition(": ")
        name = name.strip("`")
        if name.lower() in taken:
            continue
        taken.add(name.lower())
        dtype = dtype.strip()
        if dtype == "VOID":
            dtype = "STRING"
        elif dtype.startswith(("OBJECT", "ARRAY")):
            dtype = "VARIANT"
        out.append((name, dtype.lower()))
    return out


# Reference SQL (DuckDB) over the landed tables, registered as views by name.

_PAGE_ITEMS = """
pages AS (
  SELECT DISTINCT ON (response_id) response_id, crawl_id, page_no, user_name, body FROM api_responses
  WHERE kind = '{kind}' AND status = 200 {extra}
),
arrays AS (
  SELECT *, json_extract(body, '$[*]') AS items FROM pages
  WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'
),
items AS (
  SELECT response_id, crawl_id, page_no, user_name, unnest(items) AS item,
         unnest(generate_series(0, len(items) - 1)) AS pos
  FROM arrays
)"""

LISTING_REPOS_SQL = f"""
WITH {_PAGE_ITEMS.format(kind="listing", extra="AND page_no < 5")}
SELECT response_id, crawl_id, page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(item, '$.url') AS url, json_extract_string(item, '$.owner.login') AS owner
FROM items
"""

TRENDING_REPOS_SQL = f"""
WITH {_PAGE_ITEMS.format(kind="trending", extra="")}
SELECT response_id, CAST(pos AS INTEGER) AS pos, json_extract_string(item, '$.url') AS url,
       json_extract_string(item, '$.author') AS owner,
       CASE WHEN json_type(item, '$.stars') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(item, '$.stars') AS INTEGER) END AS stars
FROM items
"""

STARRED_REPOS_SQL = rf"""
WITH {_PAGE_ITEMS.format(kind="starred", extra="AND page_no = 0")}
SELECT response_id, CAST(pos AS INTEGER) AS pos,
       regexp_replace(json_extract_string(item, '$.url'), 'https://api\.gitforge\.example/repos', 'https://gitforge.example') AS url,
       user_name AS owner,
       CASE WHEN json_type(item, '$.stargazers_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(trunc(CAST(json_extract(item, '$.stargazers_count') AS DOUBLE)) AS INTEGER) END AS stars
FROM items WHERE pos < 100
"""

NEXT_PAGE_LINKS_SQL = """
SELECT DISTINCT ON (response_id) response_id, crawl_id, page_no, split_part(substr(link_header, 2), '>', 1) AS next_url
FROM api_responses WHERE kind = 'listing' AND link_header IS NOT NULL
"""

REPO_URL_FORMS_SQL = r"""
WITH urls AS (
  SELECT url FROM corpus_repos WHERE url IS NOT NULL
  UNION
  SELECT url FROM catalog_log WHERE url IS NOT NULL
)
SELECT url,
       CASE WHEN contains(url, 'https://api') THEN url
            ELSE replace(url, 'https://gitforge.example/', 'https://api.gitforge.example/repos/') END || '/readme' AS readme_url,
       regexp_replace(url, 'https://api\.gitforge\.example/repos', 'https://gitforge.example') AS web_url,
       regexp_replace(url, '^.*/', '') AS name
FROM urls
"""

PUBLISH_DAILY_DUMPS_SQL = """
WITH arrays AS (
  SELECT dump_id, json_extract(body, '$[*]') AS items FROM daily_dumps
  WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'
),
items AS (SELECT dump_id, unnest(items) AS item, unnest(generate_series(0, len(items) - 1)) AS pos FROM arrays),
fields AS (
  SELECT dump_id, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(item, '$.url') = 'VARCHAR' THEN json_extract_string(item, '$.url') ELSE '' END AS url,
         CASE WHEN json_type(item, '$.owner') = 'VARCHAR' THEN json_extract_string(item, '$.owner') ELSE '' END AS owner,
         CASE WHEN json_type(item, '$.readme') = 'VARCHAR' THEN json_extract_string(item, '$.readme') ELSE '' END AS readme,
         coalesce(CASE WHEN json_type(item, '$.stars') IN ('UBIGINT', 'BIGINT')
                       THEN TRY_CAST(json_extract(item, '$.stars') AS INTEGER) END, 0) AS stars
  FROM items
)
SELECT dump_id, pos, 'daily-repos' AS topic, url, owner, readme, stars,
       to_json({'url': url, 'owner': owner, 'readme': readme, 'stars': stars})::VARCHAR AS value
FROM fields
"""
