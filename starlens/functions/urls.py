"""Repository URL forms: web page, API resource, README resource, short name.

A forge serves every repository twice: as a web page
(``<web_root>/<owner>/<repo>``) and as an API resource
(``<api_root>/<owner>/<repo>``). The catalog is keyed by the web form; README
requests use the API form plus ``/readme``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForgeHosts:
    """Where the forge serves web pages and its API.

    The default hosts are those of the forge this service crawls.
    """

    web_root: str = "https://gitforge.example"
    api_root: str = "https://api.gitforge.example/repos"
    api_marker: str = "https://api"


DEFAULT_HOSTS = ForgeHosts()


def readme_api_url(url: Column, hosts: ForgeHosts = DEFAULT_HOSTS) -> Column:
    """README resource of a repository URL given in either form.

    A URL that is not already an API URL has every ``<web_root>/`` rewritten
    to ``<api_root>/``; then ``/readme`` is appended.
    """
    rewritten = F.when(
        ~url.contains(hosts.api_marker),
        F.replace(url, F.lit(hosts.web_root + "/"), F.lit(hosts.api_root + "/")),
    ).otherwise(url)
    return F.concat(rewritten, F.lit("/readme"))


def web_url(url: Column, hosts: ForgeHosts = DEFAULT_HOSTS) -> Column:
    """Web form of a URL: the first ``<api_root>`` becomes ``<web_root>``; other URLs are unchanged."""
    at = F.instr(url, hosts.api_root)
    return F.when(
        at > 0, F.overlay(url, F.lit(hosts.web_root), at, F.lit(len(hosts.api_root)))
    ).otherwise(url)


def repo_name(url: Column) -> Column:
    """Text after the last ``/`` ('' when the URL ends with ``/``, the whole URL without one)."""
    return F.substring_index(url, "/", -1)


def first_link_target(link_header: Column) -> Column:
    """Target of the first link of a ``Link`` header, whatever its relation.

    Drops the opening ``<`` (the first character) and keeps the text up to the
    first ``>``, or the whole remainder when there is none.
    """
    return F.substring_index(F.substring(link_header, 2, 2147483647), ">", 1)
