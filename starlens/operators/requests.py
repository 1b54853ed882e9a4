"""Answer single suggestion requests from the starred pages that were fetched for them.

Each request brings its own repositories to leave out, at times thousands. How far down a label's list it
has to read depends on how many of them carry the label, so requests are put into classes by that number
(powers of two) and every class gets its own short list of candidates per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.jsonfields import array_objects
from starlens.functions.names import norm_name
from starlens.functions.urls import DEFAULT_HOSTS, ForgeHosts, web_url
from starlens.operators.recommend import DEFAULT_K, by_stars, top_n, with_owner_key
from starlens.sources.catalog import latest_per_key


def request_stars(pages: DataFrame, hosts: ForgeHosts = DEFAULT_HOSTS) -> DataFrame:
    """Distinct web urls starred by each request's user: request_id, url.

    Of several successful fetches of one page the latest counts (then the highest fetch_id), even if its
    body isn't an array and so holds no stars.
    """
    urls = F.transform(array_objects(F.col("body")), lambda item: F.from_json(item, "url string")["url"])
    fetched = pages.where("status = 200").select("request_id", "page_no", F.struct("fetched_at", "fetch_id").alias("at"), urls.alias("urls"))
    latest = latest_per_key(fetched, ["request_id", "page_no"], "at", ["request_id", "page_no", "urls"])
    return latest.select("request_id", F.explode("urls").alias("url")).where("url is not null").select("request_id", web_url(F.col("url"), hosts).alias("url")).distinct()


def answer_requests(requests: DataFrame, stars: DataFrame, catalog: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For each request and each label among its stars the ``k`` most-starred catalog rows that the user neither starred nor owns.

    requests: request_id, user_name. stars: distinct request_id, url. Columns: request_id, label, rnk, url, owner, stars.
    """
    known = stars.join(catalog.select("url", "label"), "url")
    # A power of two that is at least the number of rows which the request leaves out of a label's list.
    left_out = F.pow(F.lit(2), F.ceil(F.log2(F.count("*")))).cast("int")
    profile = known.groupBy("request_id", "label").agg(left_out.alias("left_out"))
    profile = profile.join(requests.select("request_id", norm_name("user_name").alias("user_name")), "request_id")
    candidates = request_candidates(catalog, profile.select("label", "left_out").distinct(), k)
    offered = profile.join(candidates, ["label", "left_out"]).where(F.col("owner_key") != F.col("user_name"))
    offered = offered.join(stars, ["request_id", "url"], "left_anti")
    return top_n(offered, ["request_id", "label"], by_stars(), k, "rnk").select("request_id", "label", "rnk", "url", "owner", "stars")


def request_candidates(catalog: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """The only rows that a request can get which leaves out at most ``left_out`` starred rows of a label, and one owner.

    Of one owner's rows the first ``k + left_out`` can be reached; they are also the most that an excluded owner hides.
    """
    most = classes.agg(F.coalesce(F.max("left_out"), F.lit(0))).first()[0]
    per_owner = top_n(with_owner_key(catalog), ["label", "owner_key"], by_stars(), k + most, "_of_owner")
    reachable = per_owner.join(classes, "label").where(F.col("_of_owner") <= k + F.col("left_out"))
    ranked = reachable.withColumn("_place", F.row_number().over(Window.partitionBy("label", "left_out").orderBy(*by_stars())))
    return ranked.where((F.col("_place") <= 2 * (k + most)) & (F.col("_place") <= 2 * (k + F.col("left_out")))).drop("_of_owner", "_place", "seq")
