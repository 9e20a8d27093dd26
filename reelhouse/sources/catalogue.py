"""Catalogue search: stored responses, or live calls through a caller's function."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import search_term

RESPONSE_COLUMNS = "lookup_id long, query_title string, status_code int, body string, fetched_at timestamp"


class StoredResponses:
    """A catalogue answered from a table of earlier search calls
    (lookup_id, query_title, status_code, body, fetched_at)."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def search(self, titles: DataFrame) -> DataFrame:
        """Every stored call made for one of ``titles`` (a ``title`` column)."""
        wanted = titles.select(F.col("title").alias("query_title")).distinct()
        return self.responses.join(wanted, "query_title", "left_semi").select(
            "lookup_id", "query_title", "status_code", "body", "fetched_at")


class FetchingCatalogue:
    """A catalogue called through ``fetch(search_key) -> (status_code, body)``.

    A call that raises an error is stored without status and body, as one that got no
    answer, and the other titles go on. Titles are spread over ``parallelism`` tasks, which bounds the number of concurrent
    calls. Calls have side effects, so callers write the responses once before parsing
    them (Spark may recompute a task)."""

    def __init__(self, fetch: Callable[[str], tuple], parallelism: int = 8):
        self.fetch = fetch
        self.parallelism = parallelism

    def search(self, titles: DataFrame) -> DataFrame:
        fetch = self.fetch

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for title, key in zip(batch["title"], batch["key"]):
                    try:
                        status, body = fetch(key)
                    except Exception:  # whatever a caller's function raises; the title counts as not answered
                        status, body = None, None
                    out.append((title, status, body, datetime.now(timezone.utc)))
                yield pd.DataFrame(out, columns=["query_title", "status_code", "body", "fetched_at"])

        keyed = titles.select("title").distinct().select("title", search_term("title").alias("key"))
        answered = keyed.repartition(self.parallelism).mapInPandas(
            call, "query_title string, status_code int, body string, fetched_at timestamp")
        return answered.select(F.xxhash64("query_title", "fetched_at").alias("lookup_id"),
                               "query_title", "status_code", "body", "fetched_at")
