"""Block or allow URLs by rules, and carry the decisions over to their aliases."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycanon.operators.components import connected_components
from paycanon.llm.tables import write_shared


class Rule(NamedTuple):
    """A host with all its subdomains, the beginning of the path, and ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a URL without ``://``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def judge_urls(pages: DataFrame, aliases: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge every page's ``url`` by ``rules`` and, where none fits, by its aliases.

    ``pages`` needs ``page_id`` and ``url``; ``aliases`` has two columns of URLs that stand
    for the same page, such as redirects and canonical links.  Other columns of ``pages``
    are ignored.  Returns per page ``page_id``, ``host``, ``path``, ``rule`` (``host`` and
    ``path`` of the longest rule that fits, or null) and ``verdict``.

    A page's own rule always decides.  Pages without one follow their alias group, all URLs
    connected by aliases, listed in ``pages`` or not: an explicit allow in the group wins,
    then an explicit block, else they are allowed.  Null URLs belong to no group.
    ``rules`` is a short list: it becomes part of the query.
    """
    rule, verdict = _longest(rules)
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).select(
        "page_id", F.unhex(F.md5("url")).alias("key"), "host", "path", rule.alias("rule"), verdict.alias("own"))

    left, right = (F.col(f"`{c}`") for c in aliases.columns)
    links = aliases.where(left != right)
    groups = write_shared(
        connected_components(links.select(F.unhex(F.md5(left)).alias("a"), F.unhex(F.md5(right)).alias("b"))), "alias-groups")
    ends = links.select(F.explode(F.array(left, right)).alias("url")).distinct().select(
        F.unhex(F.md5("url")).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    decided = (
        ends.select("node", verdict.alias("own")).where("own IS NOT NULL").join(groups, "node")
        .groupBy("component").agg(F.min("own").alias("inherited"))  # "allow" sorts before "block"
    )
    inherited = groups.join(decided, "component").select(F.col("node").alias("key"), "inherited")
    return judged.join(inherited, "key", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "inherited", F.lit("allow")).alias("verdict"))


def _longest(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits the columns ``host`` and ``path``, and its verdict; of equals, the first."""
    name, verdict = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        name.append(F.when(fits, r.host + r.path))
        verdict.append(F.when(fits, r.verdict))
    return F.coalesce(*name), F.coalesce(*verdict)
