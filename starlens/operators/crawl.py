"""Jobs over landed crawler responses: listing, trending and starred pages and READMEs.

Every HTTP response the crawlers stored is one row of a responses table
(``response_id, crawl_id, kind, request_url, user_name, page_no, status,
link_header, body, fetched_at``). Identical stored copies share a
``response_id``. Pages are parsed with declared schemas; a body that is not the
expected JSON shape parses to null and contributes nothing.

Copies are removed after a page is flattened, on the small projected rows
rather than on whole bodies, so the shuffle carries ids and short strings only.
Copies are identical rows, so a plain ``distinct`` (a hash aggregate on the
row) removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.codec import decode_base64_text
from starlens.functions.jsonfields import RECORD, array_objects, as_int32, as_string
from starlens.functions.text import clean_readme
from starlens.functions.urls import DEFAULT_HOSTS, ForgeHosts, first_link_target, readme_api_url, web_url
from starlens.sources.catalog import latest_per_key
from starlens.sources.tables import without_copies

LISTING_ITEM = "url string, owner struct<login:string>"
TRENDING_ITEM = "url string, author string, stars int"
STARRED_ITEM = "url string, stargazers_count double"
README_PAYLOAD = (
    "struct<name:string,path:string,sha:string,size:bigint,url:string,html_url:string,"
    "git_url:string,download_url:string,type:string,content:string,encoding:string,"
    "_links:struct<self:string,git:string,html:string>>"
)

DEFAULT_PAGES = 5
STARRED_CAP = 100


def ok_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Successful (HTTP 200) responses of one kind."""
    return responses.where((F.col("kind") == kind) & (F.col("status") == 200))


def page_items(pages: DataFrame, columns: list[str], schema: str, most: int | None = None) -> DataFrame:
    """One row per element of each page's JSON array (its first ``most``): columns, pos, item.

    An element that isn't an object has no fields; a body that isn't an array gives no rows.
    """
    items = pages.select(*columns, F.posexplode(array_objects(F.col("body"))).alias("pos", "item"))
    items = items if most is None else items.where(F.col("pos") < most)
    return items.select(*columns, F.col("pos").cast("int").alias("pos"), F.from_json("item", schema).alias("item"))


def listing_repos(responses: DataFrame, pages: int = DEFAULT_PAGES) -> DataFrame:
    """Flatten the successful listing pages among the first ``pages`` attempts of every crawl.

    Columns: response_id, crawl_id, page_no, pos, url, owner. Repeats across
    pages are kept; copies of one stored response count once.
    """
    pages_df = ok_responses(responses, "listing").where(F.col("page_no") < pages)
    items = page_items(pages_df, ["response_id", "crawl_id", "page_no"], LISTING_ITEM)
    flat = items.select(
        "response_id", "crawl_id", "page_no", "pos",
        F.col("item.url").alias("url"), F.col("item.owner.login").alias("owner"),
    )
    return flat.distinct()


def trending_repos(responses: DataFrame) -> DataFrame:
    """Flatten successful trending pages: ``author`` becomes ``owner``.

    ``stars`` is the JSON integer when it fits 32 bits, else null (a quoted or
    fractional value does not parse under the declared integer type).
    Columns: response_id, pos, url, owner, stars.
    """
    items = page_items(ok_responses(responses, "trending"), ["response_id"], TRENDING_ITEM)
    flat = items.select(
        "response_id", "pos", F.col("item.url").alias("url"),
        F.col("item.author").alias("owner"), F.col("item.stars").alias("stars"),
    )
    return flat.distinct()


def starred_repos(responses: DataFrame, cap: int = STARRED_CAP, hosts: ForgeHosts = DEFAULT_HOSTS) -> DataFrame:
    """First starred page of every fetch, at most ``cap`` stars, owned by the starring user.

    ``url`` is rewritten to the web form (the catalog key); ``stars`` is the
    star count truncated toward zero to a 32-bit integer (null when absent).
    Columns: response_id, pos, url, owner, stars, api_url.
    """
    pages_df = ok_responses(responses, "starred").where(F.col("page_no") == 0)
    items = page_items(pages_df, ["response_id", "user_name"], STARRED_ITEM, cap)
    flat = items.select(
        "response_id",
        "pos",
        web_url(F.col("item.url"), hosts).alias("url"),
        F.col("user_name").alias("owner"),
        F.col("item.stargazers_count").try_cast("int").alias("stars"),
        F.col("item.url").alias("api_url"),
    )
    return flat.distinct()


def next_page_links(responses: DataFrame) -> DataFrame:
    """Follow-up page URL of every listing response: the first link of its Link header.

    Columns: response_id, crawl_id, page_no, next_url.
    """
    rows = responses.where((F.col("kind") == "listing") & F.col("link_header").isNotNull()).select(
        "response_id", "crawl_id", "page_no", first_link_target(F.col("link_header")).alias("next_url")
    )
    return rows.distinct()


def readme_payloads(responses: DataFrame) -> DataFrame:
    """Typed fields and decoded text of every successful README response.

    Columns: response_id, request_url, name, path, sha, size, encoding,
    plaincontent. ``plaincontent`` is null for null or invalid base64 content.
    """
    payload = ok_responses(responses, "readme").select(
        "response_id", "request_url", F.from_json("body", README_PAYLOAD).alias("p")
    )
    decoded = payload.select(
        "response_id", "request_url",
        F.col("p.name").alias("name"), F.col("p.path").alias("path"), F.col("p.sha").alias("sha"),
        F.col("p.size").alias("size"), F.col("p.encoding").alias("encoding"),
        decode_base64_text(F.col("p.content")).alias("plaincontent"),
    )
    return without_copies(decoded, "response_id")


def latest_readmes(responses: DataFrame) -> DataFrame:
    """The README response to use for each README URL, decoded.

    Among successful README responses for one ``request_url``, the latest
    ``fetched_at`` wins, then the highest ``response_id``. Columns:
    request_url, text (null when the chosen content is null or not base64).
    """
    rows = ok_responses(responses, "readme").select(
        "request_url",
        F.struct("fetched_at", "response_id").alias("_order"),
        F.from_json("body", "struct<content:string>")["content"].alias("content"),
    )
    latest = latest_per_key(rows, "request_url", "_order", ["request_url", "content"])
    return latest.select("request_url", decode_base64_text(F.col("content")).alias("text"))


def attach_readme(
    repos: DataFrame,
    responses: DataFrame,
    url_col: str = "url",
    keep_missing: bool = False,
    stop_words: list[str] | None = None,
    hosts: ForgeHosts = DEFAULT_HOSTS,
) -> DataFrame:
    """Add the cleaned README of each repository as ``readme``.

    The README is looked up by the API README URL of ``url_col``. A repository
    whose README content is null or invalid is dropped; one without any
    successful README response is dropped too, unless ``keep_missing``, where
    it gets ''. Each README is decoded and cleaned once, before the join.
    """
    readmes = latest_readmes(responses).select(
        F.col("request_url").alias("_readme_url"),
        F.lit(True).alias("_has_readme"),
        F.col("text").isNotNull().alias("_usable"),
        clean_readme(F.col("text"), stop_words).alias("readme"),
    )
    keyed = repos.withColumn("_readme_url", readme_api_url(F.col(url_col), hosts))
    how = "left" if keep_missing else "inner"
    joined = keyed.join(readmes, "_readme_url", how)
    if keep_missing:
        joined = joined.where(F.col("_has_readme").isNull() | F.col("_usable")).withColumn(
            "readme", F.coalesce(F.col("readme"), F.lit(""))
        )
    else:
        joined = joined.where(F.col("_usable"))
    return joined.drop("_readme_url", "_has_readme", "_usable")


def encode_message(url: Column, owner: Column, readme: Column, stars: Column) -> Column:
    """One JSON message with exactly the keys url, owner, readme, stars.

    ``to_json`` omits null fields, so null strings are written as '' and a
    null star count as 0.
    """
    return F.to_json(
        F.struct(
            F.coalesce(url, F.lit("")).alias("url"),
            F.coalesce(owner, F.lit("")).alias("owner"),
            F.coalesce(readme, F.lit("")).alias("readme"),
            F.coalesce(stars, F.lit(0)).alias("stars"),
        )
    )


def dump_records(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of daily dump files under the fixed repository schema.

    A body must be a JSON array; each element gives url, owner and readme
    when they are JSON strings (else '') and stars when it is a 32-bit JSON
    integer (else 0). Returns (records, quarantined dumps).
    Records: dump_id, pos, url, owner, readme, stars.
    """
    quarantined = dumps.where(array_objects(F.col("body")).isNull()).select("dump_id", "dump_date", "file_name")
    records = page_items(dumps, ["dump_id"], RECORD).select(
        "dump_id",
        "pos",
        F.coalesce(as_string(F.col("item.url")), F.lit("")).alias("url"),
        F.coalesce(as_string(F.col("item.owner")), F.lit("")).alias("owner"),
        F.coalesce(as_string(F.col("item.readme")), F.lit("")).alias("readme"),
        F.coalesce(as_int32(F.col("item.stars")), F.lit(0)).alias("stars"),
    )
    return records, quarantined
