"""Recovery of a lost warehouse from its archived feed files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelhouse.plans import loads, model
from reelhouse.sources.landing import read_archive
from reelhouse.sources.warehouse import Warehouse, just_after, load_tag


def restore_from_archive(wh: Warehouse, archives: dict[str, str], run_ts: datetime) -> DataFrame:
    """Refill the raw tables of an empty warehouse and load the model from them. Returns the serving view.

    ``archives`` names the folder of CSV files for each of ``loads.RAW_TABLES``; the files' paths tell when
    their rows were first loaded (``read_archive``), and the rows get that time again. The files stay as they are.
    The watermark moves last. A run that broke off is repeated with the same run time, keeps the raw
    tables that it had finished, and ends in the same rows, as does a repeated run."""
    if not loads.is_finished(wh, loads.TRANSFORM, run_ts):
        load = load_tag("restored", run_ts)
        for table in loads.RAW_TABLES:
            if not wh.has_load(table, load):
                columns = T.StructType([f for f in wh.schema(table).fields if f.name != "insert_timestamp"])
                wh.append(table, read_archive(wh.spark, archives[table], columns), load)
        loads.load_all_rows(wh, run_ts)
        wh.advance_watermark(loads.TRANSFORM, just_after(run_ts), run_ts)
    return model.serving_view(*[wh.read(t) for t in ("fct_streaming", "dim_movie", "bridge_movie_genre", "dim_genre")])
