"""URL filtering: host rules first, then a list of URLs behind a blocked Bloom filter.

A list may hold billions of URLs. Those that its Bloom filter passes may be listed; only they are
shuffled, to an exact join with the list, which removes the false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.bloom import with_possible
from reelhouse.llm.storage import stored


class Rule(NamedTuple):
    """Holds for a host, all its subdomains, and paths that begin with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for NULL or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling of a URL: no scheme, fragment, default port, ``www.`` or final slash; host in lower
    case; query parameters in order. NULL without a host."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)?$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")), "&")
    full = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", full)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """A verdict for every row of ``pages(page_id, url)``.

    Returns ``page_id, host, path, rule, verdict, is_listed``. The longest rule that fits decides (of
    equally long ones the first given); ``rule`` names it, host and path together. Without one, URLs in
    ``listed(url)`` are blocked and others allowed. ``is_listed`` is NULL where a rule decided. NULL
    and malformed URLs have an empty host and path and are allowed. Repeated rows stay.
    """
    host, path = F.col("host"), F.col("path")
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("listed"))
    judged = judged.withColumn("rule", rule).withColumn("verdict", verdict)
    columns = ["page_id", "host", "path", "rule", "verdict", "is_listed"]

    ruled = judged.where("rule is not null").withColumn("is_listed", F.lit(None).cast("boolean")).select(columns)
    names = stored(listed.select(canonical(F.col("url")).alias("listed")).where("listed is not null").distinct(), "listed-urls")
    looked_up = with_possible(judged.where("rule is null"), "listed", names)
    clear = looked_up.where("not possible").withColumn("is_listed", F.lit(False))
    possible = looked_up.where("possible").join(names.withColumn("is_listed", F.lit(True)), "listed", "left").withColumn("is_listed", F.coalesce("is_listed", F.lit(False)))
    method = F.when(F.col("is_listed"), "block").otherwise("allow")
    return ruled.union(clear.withColumn("verdict", method).select(columns)).union(possible.withColumn("verdict", method).select(columns))
