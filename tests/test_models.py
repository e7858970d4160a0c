"""Models: checked against brute force on built rows and by held-out accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from backlogflow.operators import models
from backlogflow.operators.calendar import overrides_frame
from backlogflow.plans.common import overrides, snapshot


def test_steady_state_matches_power_iteration(spark):
    moves = [("A", "A", 8), ("A", "B", 2), ("B", "A", 3), ("B", "B", 5), ("B", None, 2),
             (None, "A", 1), (None, None, 1)]
    df = spark.createDataFrame(moves, "from_exception string, to_exception string, moves long")
    got = {r[0]: r[1] for r in models.steady_state(df).collect()}
    states = ["A", "B", None]
    counts = np.zeros((3, 3))
    for a, b, n in moves:
        counts[states.index(a), states.index(b)] += n
    p = counts / counts.sum(axis=1, keepdims=True)
    start = counts.sum(axis=1) / counts.sum()
    expected = start @ np.linalg.matrix_power(p, 256)
    for i, s in enumerate(states):
        assert abs(got[s] - expected[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_cluster_key_groups_variants_only(spark):
    # made up for the test: spelling variants of one label and two distinct labels
    texts = ["Contrôle IBAN en échec", "Contróle IBAN en échec", "Contrôle IBAN en échec",
             " CONTRÔLE IBAN EN ÉCHEC", "⚠️ Données manquantes", "Données manquantes 🚧",
             "Timeout appel Jolin", "Timeout appel Tolin", None]
    rows = spark.createDataFrame([(t,) for t in texts], "exception string")
    clusters = {r["exception"]: r["cluster_key"] for r in models.exception_label_clusters(rows).collect()}
    assert len({clusters[t] for t in texts[:4]}) == 1
    assert clusters[texts[4]] == clusters[texts[5]]
    assert clusters["Timeout appel Jolin"] != clusters["Timeout appel Tolin"]
    assert None not in clusters


def test_misspelt_labels_join_the_label_that_was_meant(spark):
    # made up for the test: typing errors, and system names that differ by one letter
    counts = {
        "Timeout appel Jolin": 100, "Rejet Jolin": 40, "Timeout appel Tolin": 2, "Rejet Tolin": 2,
        "Tmieout appel Jolin": 3, "Timeout apel Jolin": 1, "Timeout appell  JOLIN": 1, "Timeout appel Jolxyn": 1,
        "Lot 12345": 90, "Lot 12346": 1, "Rejets Jolin": 30, "": 1,
    }
    rows = spark.createDataFrame([(text,) for text, n in counts.items() for _ in range(n)], "exception string")
    got = {r["exception"]: (r["cluster_label"], r["members"], r["cluster_rows"]) for r in models.exception_label_clusters(rows).collect()}
    joined = {"Timeout appel Jolin", "Tmieout appel Jolin", "Timeout apel Jolin", "Timeout appell  JOLIN"}
    assert got == {text: ("Timeout appel Jolin", 4, 105) if text in joined else (text, 1, n) for text, n in counts.items()}
    assert models.exception_label_clusters(rows.where("false")).count() == 0


def test_forecast_over_rolling_origins(spark, tables_root):
    """Fit on the history up to several cut-off dates and score the next 14 days."""
    rows = snapshot(spark, f"{tables_root}/sf0.01")
    per_day = sorted(models.daily_backlog(rows).collect())
    model_errors, naive_errors = [], []
    for cut in range(len(per_day) - 50, len(per_day) - 14, 9):
        cutoff, last_value = per_day[cut - 1]
        train = rows.where(F.col("snapshot_date") <= F.lit(cutoff))
        forecast = {r[0]: r[1] for r in models.backlog_forecast(train, horizon=30).collect()}
        held = per_day[cut:cut + 14]
        model_errors += [abs(forecast[d] - n) / n for d, n in held if d in forecast]
        naive_errors += [abs(last_value - n) / n for d, n in held]
    assert np.mean(model_errors) < 0.08
    assert np.mean(model_errors) <= np.mean(naive_errors) * 1.25


def test_treatment_likelihood_ranks_held_out_outcomes(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    rows, cal = snapshot(spark, tables), overrides(spark, tables)
    examples = models.treatment_examples(rows, cal).cache()
    cutoff = dt.date(2026, 1, 31)
    train = examples.where(F.col("outcome_date") <= F.lit(cutoff))
    test = examples.where(F.col("outcome_date") > F.lit(cutoff))
    base = train.agg(F.avg("treated")).first()[0]
    rates = models.fit_treatment_rates(train)
    scored = models.score_treatment(test, rates, base).select("treated", "likelihood").toPandas()
    pos = scored[scored.treated == 1].likelihood.to_numpy()
    neg = scored[scored.treated == 0].likelihood.to_numpy()
    ranks = np.concatenate([pos, neg]).argsort().argsort() + 1
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc > 0.55
    full = models.treatment_likelihood(rows, cal)
    assert full.where((F.col("likelihood") < 0) | (F.col("likelihood") > 1)).count() == 0
    last = rows.agg(F.max("snapshot_date")).first()[0]
    open_last = rows.where(F.col("snapshot_date") == F.lit(last)).select("ticket_ref").distinct().count()
    assert full.count() == open_last
    assert overrides_frame(spark).count() == 2


def test_steady_state_shares_sum_to_one_with_a_dead_end(spark):
    moves = spark.createDataFrame([("A", "B", 3), ("A", "A", 1), ("C", "A", 2)], "from_exception string, to_exception string, moves long")
    shares = {row[0]: row[1] for row in models.steady_state(moves).collect()}
    assert abs(sum(shares.values()) - 1) < 1e-9 and shares["B"] > 0


def test_steady_state_of_alternating_and_separate_exceptions(spark):
    schema = "from_exception string, to_exception string, moves long"
    alternating = spark.createDataFrame([("A", "B", 3), ("B", "A", 1)], schema)
    shares = {row[0]: row[1] for row in models.steady_state(alternating).collect()}
    assert abs(shares["A"] - 0.5) < 1e-8 and abs(shares["B"] - 0.5) < 1e-8
    # C leaves for two groups that nothing leaves: {D} and {E, F}, where E stays three times as long as F
    apart = spark.createDataFrame([("C", "D", 1), ("C", "E", 3), ("D", "D", 2), ("E", "E", 2), ("E", "F", 1), ("F", "E", 1)], schema)
    shares = {row[0]: row[1] for row in models.steady_state(apart).collect()}
    at_d, at_ef = 0.2 + 0.4 / 4, 0.4 + 0.4 * 3 / 4
    for name, share in {"C": 0, "D": at_d, "E": at_ef * 0.75, "F": at_ef * 0.25}.items():
        assert abs(shares[name] - share) < 1e-7
    assert models.steady_state(apart.where("false")).isEmpty()


def test_likelihood_moves_little_with_one_more_example(spark):
    schema = "exception string, queue string, age_band string, treated int"
    rare = [("rare", "q", "0", 1)]
    scores = []
    for count in range(3, 8):
        examples = spark.createDataFrame(rare * count + [("common", "q", "0", 0)] * 60, schema)
        found = models.score_treatment(spark.createDataFrame(rare, schema), models.fit_treatment_rates(examples), 0.1)
        scores.append(found.first()["likelihood"])
    steps = np.diff(scores)
    assert (steps > 0).all() and steps.max() < 0.07
