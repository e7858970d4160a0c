"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from backlogflow.operators import history
from backlogflow.plans import approx
from backlogflow.plans.common import overrides, snapshot
from backlogflow.plans.dashboard import daily_ticket_counts, exception_counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_counts_within_bounds(spark, tables_root, scale):
    tables = f"{tables_root}/{scale}"
    exact = {r[0]: r[1] for r in daily_ticket_counts(spark, tables).collect()}
    estimate = {r[0]: r[1] for r in approx.approx_daily_ticket_counts(spark, tables).collect()}
    assert set(estimate) == set(exact)
    for day, n in exact.items():
        assert abs(estimate[day] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_exceptions_keeps_frequent_ones(spark, tables_root, scale):
    tables = f"{tables_root}/{scale}"
    exact = {r[0]: r[1] for r in exception_counts(spark, tables).collect()}
    total = sum(exact.values())
    estimate = {r[0]: r[1] for r in approx.approx_top_exceptions(spark, tables).collect()}
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in estimate
        if n < 0.0025 * total:
            assert name not in estimate
    for name, value in estimate.items():
        assert abs(value - exact[name]) <= 0.05 * exact[name]


def test_approx_quantiles_are_close_in_rank(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    lengths = sorted(
        r[0] for r in history.presence_episodes(snapshot(spark, tables), overrides(spark, tables))
        .select("dates_present").collect()
    )
    n = len(lengths)
    row = approx.approx_episode_length_quantiles(spark, tables).first()
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        target = q * n
        positions = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert positions, value
        assert min(abs(p - target) for p in positions) <= max(0.01 * n, 1) or (
            positions[0] <= math.ceil(target) <= positions[-1]
        )
