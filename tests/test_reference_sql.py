"""Each job against the reference SQL beside it, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from streamkit.plans import (
    over_windows,
    running,
    topic,
    words,
)
from tests.conftest import duck, same_rows


def _folders(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for cand in (os.path.join(root, "odd"), odd):
        if os.path.isdir(cand):
            out.append(cand)
            break
    return out


def test_over_range_matches_reference_sql_without_clock(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = over_windows.over_range_avg(spark, folder)
    now = got.select("now_time").first()[0]
    assert len(now) == 8 and now[2] == ":" and now[5] == ":"
    expected = duck(folder).execute(over_windows.RANGE_2S_COUNT_ROUNDED_AVG_SQL).fetchall()
    assert same_rows(got.drop("now_time").collect(), expected, rel=0, abs_tol=1e-12)
