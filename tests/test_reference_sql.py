"""Every query that has reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from emlak.plans import queries
from emlak.plans.reference_sql import REFERENCE_SQL

from support import assert_same_rows

SAMPLES = ("sf0.01", "odd")


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, sample, name):
    base = os.path.join(data_dir, sample)
    if not os.path.isdir(base):
        pytest.skip(f"no {sample} sample")
    df = getattr(queries, name)(spark, base)
    assert_same_rows(df, base, REFERENCE_SQL[name])
