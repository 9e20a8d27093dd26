"""Jobs that change what earlier loads left: corrections of the model, upkeep of the raw history,
the daily run over both flows, and checks of loads and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.jobs.settings import RUN_TS, WITHDRAWN_LOAD
from reelhouse.plans import corrections, history, ingest, loads, model_keys
from reelhouse.session import new_work_folder
from reelhouse.sources.catalogue import StoredResponses
from reelhouse.sources.tables import Inputs, conform
from reelhouse.sources.warehouse import Warehouse

CORRECTION = ["release_date", "vote_average", "vote_count", "n_links", "n_facts"]


def _warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    return loads.warehouse_over_inputs(spark, new_work_folder(spark, purpose), Inputs(spark, folder))


def _with_facts(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """The stored model with the facts of every export row, linked as its movie dimension says."""
    wh = _warehouse(spark, folder, purpose)
    loads.load_fact(wh, RUN_TS, mark=F.lit(loads.EARLIEST))
    return wh


def _rebuilt(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    return loads.rebuild_from_scratch(_warehouse(spark, folder, f"{purpose}-source"), new_work_folder(spark, purpose), RUN_TS)


def repair_unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The titles that get their movie from a stored search response, with what changed for each."""
    wh = _with_facts(spark, folder, "repair_unmatched_titles")
    repaired = corrections.repair_unmatched_titles(wh, Inputs(spark, folder).title_lookups(), RUN_TS)
    return repaired.select("title", "id_movie", *CORRECTION)


def correct_movie_picks(spark: SparkSession, folder: str) -> DataFrame:
    """The titles moved to the most voted candidate of their search, with what changed for each."""
    wh = _with_facts(spark, folder, "correct_movie_picks")
    corrected = corrections.correct_movie_picks(wh, Inputs(spark, folder).title_lookups(), RUN_TS)
    return corrected.select("title", "id_movie", "n_replaced", *CORRECTION)


def refresh_movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge after each movie got the genres of its latest details."""
    wh = _warehouse(spark, folder, "refresh_movie_genres")
    return conform(corrections.refresh_movie_genres(wh, RUN_TS), schemas.BRIDGE_COLS)


def unify_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The facts after spellings of one title that differ by case or outer spaces became one."""
    return conform(corrections.unify_title_variants(_rebuilt(spark, folder, "unify_title_variants")), schemas.FACT_COLS)


def recover_quarantined_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of viewings that had been set aside for the form of their date."""
    wh = _rebuilt(spark, folder, "recover_quarantined_dates")
    return conform(corrections.recover_quarantined_dates(wh, RUN_TS), schemas.FACT_COLS)


def withdraw_load(spark: SparkSession, folder: str) -> DataFrame:
    """The facts that remain when one export load is taken back."""
    return conform(history.withdraw_load(_rebuilt(spark, folder, "withdraw_load"), WITHDRAWN_LOAD), schemas.FACT_COLS)


def compact_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """The raw viewing history without repeats among rows that both flows have processed."""
    return history.compact_raw_history(_warehouse(spark, folder, "compact_raw_history"))


def reconcile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per export load, what became of its rows."""
    return history.reconcile_loads(Inputs(spark, folder).watch_log())


def run_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The serving view after a daily run that looks up new titles and then loads the model."""
    catalogue = StoredResponses(Inputs(spark, folder).title_lookups())
    return ingest.run_daily_refresh(_warehouse(spark, folder, "run_daily_refresh"), catalogue, RUN_TS)


def check_model_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that break the model's documented keys after a transform run."""
    wh = _warehouse(spark, folder, "check_model_keys")
    loads.run_transform(wh, RUN_TS)
    return model_keys.check_model_keys(*[wh.read(t) for t in ("dim_movie", "dim_genre", "bridge_movie_genre", "fct_streaming")])
