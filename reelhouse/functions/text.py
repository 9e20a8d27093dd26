"""Title text expressions. Titles are compared exactly everywhere unless stated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMITED_SERIES_MARK = "LIMITED SERIE"  # matches both 'Limited Series' and 'limited serie'

# An episode title: 'Show: Season N: Name' or 'Show: Season N' at the end.
EPISODE_PATTERN = r"(?s)^(.*?): Season ([0-9]+)(?::|\z)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_limited_series(title) -> Column:
    """True when the upper-cased title contains 'LIMITED SERIE' (NULL for a NULL title)."""
    return F.upper(_col(title)).contains(LIMITED_SERIES_MARK)


def is_loadable_title(title) -> Column:
    """Non-NULL title that is not a limited series: the rows the model loads."""
    title = _col(title)
    return title.isNotNull() & ~is_limited_series(title)


def search_term(title) -> Column:
    """Catalogue search key: every ASCII space becomes '+', nothing else is escaped."""
    return F.translate(_col(title), " ", "+")


def title_tokens(title) -> Column:
    """Tokens split at every single ASCII space, keeping punctuation and empty tokens."""
    return F.split(_col(title), " ", -1)


def episode_show(title) -> Column:
    """Show name of an episode title ('Show: Season N: ...'); NULL for other titles."""
    title = _col(title)
    return F.when(title.rlike(EPISODE_PATTERN), F.regexp_extract(title, EPISODE_PATTERN, 1))


def episode_season(title) -> Column:
    """Season number of an episode title: its digits without leading zeros, as text, since a
    title may hold any number of digits. NULL for other titles."""
    title = _col(title)
    return F.when(title.rlike(EPISODE_PATTERN),
                  F.ltrim(F.regexp_extract(title, EPISODE_PATTERN, 2), F.lit("0")))


def normal_title(title) -> Column:
    """Title with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(_col(title), r"(?U)^\s+|\s+$", ""))
