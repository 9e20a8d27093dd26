"""Expressions over catalogue responses: JSON parsing and the candidate picks.

Candidates stay in an array column, so choosing one per response is a per-row array
expression: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spark's reader takes single quotes and NaN by default; JSON has neither.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body) -> Column:
    """Whether a body is exactly one JSON value. False for NULL.

    Spark's readers stop after the first value and ignore what follows. So the body is read as
    the first element of a list whose second is a digest of the body: it is only found there if
    the body is one whole value."""
    digest = F.md5(_col(body))
    items = F.from_json(F.concat(F.lit("["), _col(body), F.lit(',"'), digest, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(F.get(items, F.lit(1)) == digest, F.lit(False))


def parse_search_results(body) -> Column:
    """The ordered ``results`` array of a search response body; NULL when the body is not
    valid JSON (cut short, HTML, empty) or has no results array."""
    return F.from_json(F.when(is_json(body), _col(body)), schemas.SEARCH_BODY, STRICT_JSON).getField("results")


def parse_genre_list(body) -> Column:
    """The ``genres`` array of a genre-list response body; NULL when unparseable."""
    return F.from_json(F.when(is_json(body), _col(body)), schemas.GENRE_BODY, STRICT_JSON).getField("genres")


def is_usable_search(status_code, results) -> Column:
    """A response the loader can use: status 200 and a parsed, non-NULL results array."""
    return F.coalesce((_col(status_code) == 200) & _col(results).isNotNull(), F.lit(False))


def has_vote(candidate: Column) -> Column:
    """A candidate with any vote: vote_count > 0, or vote_count = 0 and vote_average > 0.
    A NULL or missing field fails its comparison."""
    count, average = candidate["vote_count"], candidate["vote_average"]
    return F.coalesce((count > 0) | ((count == 0) & (average > 0)), F.lit(False))


def pick_last_voted(results) -> Column:
    """The candidate the loader keeps: the LAST one, in array order, with any vote.
    NULL when none qualifies or the array is empty."""
    voted = F.filter(_col(results), has_vote)
    return F.when(F.size(voted) > 0, F.element_at(voted, -1))


def pick_most_voted(results) -> Column:
    """The documented best candidate: most votes, then best average (NULL lowest), then
    the earliest in array order. NULL when none qualifies."""
    ranked = F.transform(
        _col(results),
        lambda c, i: F.struct(
            c["vote_count"].alias("vote_count"),
            c["vote_average"].alias("vote_average"),
            (-i).alias("earliness"),
            c.alias("candidate"),
        ),
    )
    voted = F.filter(ranked, lambda r: has_vote(r["candidate"]))
    return F.when(F.size(voted) > 0, F.array_max(voted)["candidate"])


def parse_genre_id(text) -> Column:
    """Genre id text ('104' or '104.0') read as a decimal number, truncated to an integer.
    NULL, '' or non-numeric text gives NULL."""
    return _col(text).try_cast("decimal(38,10)").try_cast("bigint")
