import json

import pyarrow.parquet as pq
import pytest

from starlens.functions.text import default_stop_words
from starlens.plans import ingest
from tests import brute_force as ref
from tests.conftest import data_dir

WEB, API = "https://gitforge.example", "https://api.gitforge.example/repos"


def responses(folder):
    rows = pq.read_table(f"{data_dir(folder)}/api_responses.parquet").to_pylist()
    unique = {}
    for r in rows:
        unique.setdefault(r["response_id"], r)
    return list(unique.values())


def json_array(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, list) else None


def int32(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None


def readme_url(url):
    if url is None:
        return None
    if "https://api" not in url:
        url = url.replace(WEB + "/", API + "/")
    return url + "/readme"


def latest_readme_text(rows):
    best = {}
    for r in rows:
        if r["kind"] == "readme" and r["status"] == 200:
            key = r["request_url"]
            order = (r["fetched_at"], r["response_id"])
            if key not in best or order > best[key][0]:
                obj = ref.body_object(r["body"])
                content = obj.get("content") if obj else None
                best[key] = (order, ref.decode_content(content if isinstance(content, str) else None))
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listing_trending_starred_match_brute_force(spark, folder):
    rows = responses(folder)
    listing, trending, starred = set(), set(), set()
    for r in rows:
        items = json_array(r["body"]) if r["status"] == 200 else None
        if items is None:
            continue
        for pos, it in enumerate(items):
            it = it if isinstance(it, dict) else {}
            if r["kind"] == "listing" and r["page_no"] < 5:
                owner = it.get("owner")
                listing.add((r["response_id"], r["crawl_id"], r["page_no"], pos, it.get("url"),
                             owner.get("login") if isinstance(owner, dict) else None))
            if r["kind"] == "trending":
                trending.add((r["response_id"], pos, it.get("url"), it.get("author"), int32(it.get("stars"))))
            if r["kind"] == "starred" and r["page_no"] == 0 and pos < 100:
                url = it.get("url")
                if isinstance(url, str) and API in url:
                    url = url.replace(API, WEB, 1)
                count = it.get("stargazers_count")
                stars = int(count) if isinstance(count, (int, float)) and not isinstance(count, bool) else None
                starred.add((r["response_id"], pos, url, r["user_name"], stars))
    base = data_dir(folder)
    assert {tuple(x) for x in ingest.listing_repos(spark, base).collect()} == listing
    assert {tuple(x) for x in ingest.trending_repos(spark, base).collect()} == trending
    assert {tuple(x) for x in ingest.starred_repos(spark, base).collect()} == starred


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_corpus_matches_brute_force(spark, folder):
    stops = set(default_stop_words())
    rows = responses(folder)
    texts = latest_readme_text(rows)
    expected = []
    for r in rows:
        if r["kind"] == "listing" and r["status"] == 200 and r["page_no"] < 5:
            for it in json_array(r["body"]) or []:
                it = it if isinstance(it, dict) else {}
                owner = it.get("owner")
                text = texts.get(readme_url(it.get("url")))
                if text is not None:
                    expected.append((it.get("url"), owner.get("login") if isinstance(owner, dict) else None,
                                     ref.clean(text, stops)))
    got = [tuple(x) for x in ingest.ingest_training_corpus(spark, data_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_stars_and_daily_trending_messages(spark, folder):
    stops = set(default_stop_words())
    rows = responses(folder)
    texts = latest_readme_text(rows)
    has_response = set(texts)
    stars_expected = set()
    for r in rows:
        if r["kind"] == "starred" and r["status"] == 200 and r["page_no"] == 0:
            for pos, it in enumerate((json_array(r["body"]) or [])[:100]):
                it = it if isinstance(it, dict) else {}
                api = it.get("url")
                key = api + "/readme" if isinstance(api, str) else None
                if key in has_response and texts[key] is None:
                    continue
                readme = ref.clean(texts[key], stops) if key in has_response else ""
                stars_expected.add((r["response_id"], pos, readme))
    got = ingest.publish_user_stars(spark, data_dir(folder)).collect()
    assert {(g.response_id, g.pos, g.readme) for g in got} == stars_expected
    for g in got:
        assert json.loads(g.value) == {"url": g.url or "", "owner": g.owner or "", "readme": g.readme, "stars": g.stars}
        assert g.topic == "user-starred-repos" and g.owner == g.user_name
    daily = ingest.ingest_daily_trending(spark, data_dir(folder)).collect()
    for g in daily:
        assert g.topic == "daily-repos"
        assert json.loads(g.value) == {"url": g.url, "owner": g.owner or "", "readme": g.readme, "stars": g.stars}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_dumps(spark, folder):
    dumps = pq.read_table(f"{data_dir(folder)}/daily_dumps.parquet").to_pylist()
    fixed, inferred = set(), set()
    for d in dumps:
        for pos, it in enumerate(json_array(d["body"]) or []):
            it = it if isinstance(it, dict) else {}
            s = {k: it.get(k) if isinstance(it.get(k), str) else None for k in ("url", "owner", "readme")}
            stars = it.get("stars") if isinstance(it.get("stars"), int) and not isinstance(it.get("stars"), bool) else None
            fixed.add((d["dump_id"], pos, s["url"] or "", s["owner"] or "", s["readme"] or "",
                       int32(stars) if int32(stars) is not None else 0))
            inferred.add((d["dump_id"], pos, s["url"], s["owner"], s["readme"],
                          stars if stars is not None and -(2**63) <= stars < 2**63 else None))
    got = ingest.publish_daily_dumps(spark, data_dir(folder)).collect()
    assert {(g.dump_id, g.pos, g.url, g.owner, g.readme, g.stars) for g in got} == fixed
    for g in got:
        assert set(json.loads(g.value)) == {"url", "owner", "readme", "stars"}
    got = ingest.scan_daily_dumps_inferred(spark, data_dir(folder)).collect()
    assert {(g.dump_id, g.pos, g.url, g.owner, g.readme, g.stars) for g in got} == inferred


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_trending_rows_match_brute_force(spark, folder):
    stops = set(default_stop_words())
    rows = responses(folder)
    texts = latest_readme_text(rows)
    expected = []
    for r in rows:
        if r["kind"] == "trending" and r["status"] == 200:
            for it in json_array(r["body"]) or []:
                it = it if isinstance(it, dict) else {}
                text = texts.get(readme_url(it.get("url")))
                if text is not None:
                    stars = int32(it.get("stars"))
                    expected.append((it.get("url"), it.get("author"), ref.clean(text, stops), 0 if stars is None else stars))
    got = [(g.url, g.owner, g.readme, g.stars) for g in ingest.ingest_daily_trending(spark, data_dir(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
