"""Every job with reference SQL returns exactly the rows its SQL states, on the smallest
tables and on the tables seeded with NULLs, repeats and odd text."""

import os

import pytest

from reelhouse.jobs import catalogue, model, quality, reports, upkeep
from reelhouse.plans.sql import available, reference_sql
from tests import support

MODULES = [model, reports, quality, catalogue, upkeep]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def folders():
    out = [support.tables_folder("sf0.001")]
    odd = os.path.join(os.path.dirname(support.data_root().rstrip("/")), "odd")
    if os.path.isdir(os.path.join(support.data_root(), "odd")):
        odd = os.path.join(support.data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, folder):
    got = support.spark_rows(job(name)(spark, folder))
    want = support.duck_rows(support.duck(folder), reference_sql(name))
    assert got == want, support.diff(got, want)
