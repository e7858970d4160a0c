"""Models learned from the backlog history: exception clusters, the long-run
exception mix, a backlog forecast and a treatment likelihood.

All fitting is done with Spark aggregations and joins over tables that are
either small by construction (per exception, per date) or reduced map-side
first; nothing is gathered on the driver.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from backlogflow.functions.text import queue_of
from backlogflow.operators.calendar import observed_dates, with_previous_date
from backlogflow.operators.flow import ticket_status
from backlogflow.operators.history import presence_roots
from backlogflow.schema import ARRIVAL, DATE, EXCEPTION, TICKET
from backlogflow.session import materialize

_SEPARATORS = re.compile(r"[\W_]+", re.UNICODE)


def cluster_key(text: str | None) -> str | None:
    """Key under which wording variants of an exception meet.

    Compatibility-decomposed, accents and other combining marks removed,
    case-folded, and every run of non-alphanumeric characters (spaces,
    punctuation, emoji) turned into one space.
    """
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SEPARATORS.sub(" ", bare.casefold()).strip()


@pandas_udf(T.StringType())
def _cluster_key(texts: pd.Series) -> pd.Series:
    return texts.map(cluster_key)


# Misspelt or right, the word has at least this many letters; the misspelt label is this many times rarer.
SHORTEST_MISSPELT = 5
TIMES_RARER = 20


def misspelt_keys(keys: DataFrame) -> DataFrame:
    """``cluster_key`` of labels with a typing error, and ``right_key``, the label that was meant.

    ``keys`` has one row per cluster key with its ``rows``.  Two keys belong
    together when all words but one are equal and that one has a letter added,
    left out, replaced or moved.  System names often differ by one letter too,
    but they recur in several labels: so the misspelt word must occur in no
    other label, hold no digit, and its label must be :data:`TIMES_RARER` times
    rarer.  Candidates meet on the rest of the label and the word without one
    letter, hence only words that differ by a letter ever share a group.
    """
    words = keys.select("cluster_key", "rows", F.split("cluster_key", " ").alias("_words")).select(
        "*", F.posexplode("_words").alias("_place", "_word")
    )
    once = words.groupBy("_word").agg(F.count_distinct("cluster_key").alias("_labels")).where("_labels = 1").select("_word", F.lit(True).alias("_once"))
    plain = (F.length("_word") >= SHORTEST_MISSPELT - 1) & ~F.col("_word").rlike("[0-9]")
    rest = F.transform("_words", lambda word, at: F.when(at == F.col("_place"), F.lit("")).otherwise(word))
    shorter = F.transform(
        F.sequence(F.lit(0), F.length("_word")),
        lambda at: F.concat(F.substring("_word", F.lit(1), at), F.substring("_word", at + 2, F.length("_word"))),
    )
    forms = words.where(plain).join(once, "_word", "left").select(
        "cluster_key", "rows", "_word", "_once", F.explode(F.array_distinct(F.transform(shorter, lambda form: F.xxhash64(rest, form)))).alias("_form")
    )
    rare = forms.where("_once")
    usual = forms.select("_form", F.col("cluster_key").alias("_key"), F.col("rows").alias("_rows"), F.col("_word").alias("_right"))
    letters = lambda word: F.array_sort(F.split(word, ""))
    links = (
        rare.join(usual, "_form")
        .where(F.greatest(F.length("_word"), F.length("_right")) >= SHORTEST_MISSPELT)
        .where((F.col("rows") * TIMES_RARER <= F.col("_rows")) & ((F.levenshtein("_word", "_right") <= 1) | (letters("_word") == letters("_right"))))
        .groupBy("cluster_key").agg(F.max(F.struct("_rows", "_key")).getField("_key").alias("right_key"))
    )
    return links.join(links.select(F.col("cluster_key").alias("right_key")), "right_key", "left_anti").select("cluster_key", "right_key")


def exception_label_clusters(rows: DataFrame) -> DataFrame:
    """Exceptions grouped with their case, accent, spacing and symbol variants and with misspelt ones.

    One row per distinct exception: its cluster key, the cluster's label (its
    most frequent member, ties by text), the number of members and the rows of
    the whole cluster.  The key is computed in a pandas UDF over the distinct
    exceptions only; :func:`misspelt_keys` says which typing errors count.
    """
    counts = rows.where(F.col(EXCEPTION).isNotNull()).groupBy(EXCEPTION).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keyed = materialize(counts.withColumn("cluster_key", _cluster_key(F.col(EXCEPTION))))
    misspelt = misspelt_keys(keyed.groupBy("cluster_key").agg(F.sum("rows").alias("rows")))
    keyed = keyed.join(misspelt, "cluster_key", "left").withColumn("cluster_key", F.coalesce("right_key", "cluster_key"))
    per_cluster = Window.partitionBy("cluster_key")
    best = Window.partitionBy("cluster_key").orderBy(F.col("rows").desc(), F.col(EXCEPTION))
    return keyed.select(
        EXCEPTION,
        "cluster_key",
        F.first(EXCEPTION).over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("cluster_label"),
        F.count(F.lit(1)).over(per_cluster).alias("members"),
        F.col("rows").alias("exception_rows"),
        F.sum("rows").over(per_cluster).cast("long").alias("cluster_rows"),
    )


# A state between an exception that no ticket leaves and the observed mix it goes back to.
_RESTART = "*"
STEPS_AT_ONCE = 6


def _jumps(moves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From moves between states (``state``, ``next``, ``moves``): the observed mix, how long tickets stay, and the jumps between states.

    Jumps leave out the days on which an exception stays the same; these are in
    the expected ``stay``.  An exception that only ever stays jumps to itself.
    """
    left = F.sum(F.when(F.col("state") != F.col("next"), F.col("moves")))
    states = materialize(moves.groupBy("state").agg(F.sum("moves").alias("_all"), left.alias("_left")))
    total = states.agg(F.sum("_all")).first()[0]
    start = states.select("state", (F.col("_all") / F.lit(total)).alias("share"))
    stay = states.select("state", F.coalesce(F.col("_all") / F.col("_left"), F.lit(1.0)).alias("stay"))
    ends = moves.select(F.col("next").alias("state")).distinct().join(states, "state", "left_anti")
    jumps = (
        moves.where(F.col("state") != F.col("next")).join(states, "state").select("state", "next", (F.col("moves") / F.col("_left")).alias("chance"))
        .unionByName(states.where("_left IS NULL").select("state", F.col("state").alias("next"), F.lit(1.0).alias("chance")))
        .unionByName(ends.select("state", F.lit(_RESTART).alias("next"), F.lit(1.0).alias("chance")))
        .unionByName(start.select(F.lit(_RESTART).alias("state"), F.col("state").alias("next"), F.col("share").alias("chance")))
    )
    stay = stay.unionByName(ends.select("state", F.lit(1.0).alias("stay")))
    return start, stay, materialize(jumps)


def _closed_groups(jumps: DataFrame) -> DataFrame:
    """``state`` and ``group``: the smallest state that can be reached from it, which is the same throughout a group that nothing leaves."""
    groups = jumps.select("state", F.col("state").alias("group")).distinct()
    while True:
        earlier = groups
        for _ in range(STEPS_AT_ONCE):
            reached = jumps.join(groups.withColumnRenamed("state", "next"), "next").select("state", "group")
            groups = groups.unionByName(reached).groupBy("state").agg(F.min("group").alias("group"))
        groups = materialize(groups)
        if groups.join(earlier, ["state", "group"], "left_anti").isEmpty():
            return groups


def steady_state(transitions: DataFrame, tolerance: float = 1e-9, most_steps: int = 600) -> DataFrame:
    """Long-run share of the staying backlog per exception.

    Starting from the observed mix of exceptions (the ``from`` side of all
    moves), shares follow the jumps between exceptions step by step until no
    share changes by ``tolerance``; half of each share waits at every step, so
    that exceptions which alternate settle too.  Every state is then weighed by
    how long tickets stay in it, within each group of exceptions that tickets no
    longer leave.  An exception without any observed move out goes back to the
    observed mix.  NULL (no exception) is a state of its own.

    A step is one join and sum over the observed moves, never over all pairs of
    exceptions; the work does not depend on the number of rows.
    """
    state = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))
    moves = transitions.select(state("from_exception").alias("state"), state("to_exception").alias("next"), "moves")
    if moves.isEmpty():
        return transitions.select(F.col("from_exception").alias(EXCEPTION), F.lit(0.0).alias("steady_share"))
    start, stay, jumps = _jumps(moves)
    mix = start
    for _ in range(0, most_steps, STEPS_AT_ONCE):
        before = mix
        for _ in range(STEPS_AT_ONCE):
            jumped = mix.join(jumps, "state").select(F.col("next").alias("state"), (F.col("share") * F.col("chance")).alias("share"))
            mix = mix.unionByName(jumped).groupBy("state").agg((F.sum("share") / 2).alias("share"))
        mix = materialize(mix)
        change = mix.join(before.withColumnRenamed("share", "_before"), "state", "left")
        if change.agg(F.max(F.abs(F.col("share") - F.coalesce("_before", F.lit(0.0))))).first()[0] < tolerance:
            break
    settled = materialize(mix.join(_closed_groups(jumps), "state").join(stay, "state", "left").withColumn("_time", F.col("share") * F.coalesce("stay", F.lit(0.0))))
    sums = settled.groupBy("group").agg((F.sum("share") / F.sum("_time")).alias("_scale"))
    text = F.when(F.col("state") != "", F.substring("state", 2, 1 << 30))
    return settled.where(F.col("state") != _RESTART).join(sums, "group").select(text.alias(EXCEPTION), (F.col("_time") * F.col("_scale")).alias("steady_share"))


def daily_backlog(rows: DataFrame) -> DataFrame:
    """Distinct tickets per observed date, NULL references counting as one ticket."""
    return (
        rows.groupBy(DATE, TICKET).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(DATE).agg(F.count(F.lit(1)).alias("ticket_count"))
    )


def backlog_forecast(rows: DataFrame, horizon: int = 14, history_days: int | None = None) -> DataFrame:
    """Open tickets per day for the ``horizon`` days after the last snapshot.

    A least-squares linear trend over the daily backlog plus the mean
    residual of each day of the week; ``history_days`` limits the fit to the
    most recent days (all history by default, which forecast best over
    rolling origins on the backlog history).  The fit runs as window
    aggregates over the per-date table (one row per date), so no single-row
    table is joined to anything.  Returns ``snapshot_date,
    forecast_ticket_count, trend, weekday_effect, fitted_days``.
    """
    whole = Window.partitionBy()
    per_day = materialize(daily_backlog(rows))
    if history_days is not None:
        per_day = per_day.select("*", F.max(DATE).over(whole).alias("_max")).where(
            F.col(DATE) > F.date_sub("_max", history_days)
        ).drop("_max")
    x = F.datediff(F.col(DATE), F.lit("2000-01-01").cast("date")).cast("double")
    y = F.col("ticket_count").cast("double")
    fitted = per_day.select(
        DATE, "ticket_count",
        F.coalesce(F.regr_slope(y, x).over(whole), F.lit(0.0)).alias("_slope"),
        F.coalesce(F.regr_intercept(y, x).over(whole), F.avg(y).over(whole)).alias("_intercept"),
        F.max(DATE).over(whole).alias("_last"),
        F.count(F.lit(1)).over(whole).alias("fitted_days"),
    )
    weekday = fitted.select(
        F.dayofweek(DATE).alias("_dow"), (y - (F.col("_slope") * x + F.col("_intercept"))).alias("_res")
    ).groupBy("_dow").agg(F.avg("_res").alias("_effect"))
    model = fitted.select("_slope", "_intercept", "_last", "fitted_days").distinct()
    future = model.select(
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias(DATE),
        "_slope", "_intercept", "fitted_days",
    )
    trend = F.col("_slope") * x + F.col("_intercept")
    effect = F.coalesce(F.col("_effect"), F.lit(0.0))
    return future.join(F.broadcast(weekday), F.dayofweek(DATE) == F.col("_dow"), "left").select(
        DATE,
        F.greatest(trend + effect, F.lit(0.0)).alias("forecast_ticket_count"),
        trend.alias("trend"),
        effect.alias("weekday_effect"),
        "fitted_days",
    )


def treatment_examples(rows: DataFrame, overrides: DataFrame,
                       features: DataFrame | None = None) -> DataFrame:
    """One example per (ticket, date d) present on a date's predecessor: was it treated on d?

    Features are taken from the ticket's rows on the predecessor date p: its
    exception (last row in arrival order), queue and priority, and the days
    since its stay began.  ``treated`` is 1 when the ticket has no row on d.
    Only dates d with rows of their own count.
    """
    status = ticket_status(rows, overrides)
    examples = status.where(F.col("was_present")).join(
        F.broadcast(observed_dates(rows)), DATE, "left_semi"
    ).select(TICKET, F.col(DATE).alias("_d"), (~F.col("present")).cast("int").alias("treated"))
    examples = with_previous_date(examples.withColumnRenamed("_d", DATE), overrides).select(
        TICKET, F.col(DATE).alias("outcome_date"), F.col("previous_date").alias(DATE), "treated"
    )
    return _attach(examples, features if features is not None else ticket_features(rows, overrides))


def _attach(examples: DataFrame, features: DataFrame) -> DataFrame:
    joined = examples.join(
        features,
        (examples[DATE] == features[DATE]) & examples[TICKET].eqNullSafe(features[TICKET]),
    )
    return joined.select(examples[TICKET], examples[DATE], "outcome_date", "treated",
                         EXCEPTION, "queue", "priority", "age_days", "age_band")


def ticket_features(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per (date, ticket): last exception, queue and priority of the day, and stay age in days."""
    last = rows.groupBy(DATE, TICKET).agg(
        F.max(F.struct(*ARRIVAL, EXCEPTION, "priority")).alias("_last")
    ).select(
        DATE, TICKET,
        F.col(f"_last.{EXCEPTION}").alias(EXCEPTION),
        queue_of(F.col("_last.extract_file")).alias("queue"),
        F.col("_last.priority").alias("priority"),
    )
    roots = presence_roots(rows, overrides)
    joined = last.join(roots, (last[DATE] == roots[DATE]) & last[TICKET].eqNullSafe(roots[TICKET]))
    age = F.datediff(last[DATE], F.col("episode_start"))
    return joined.select(
        last[DATE], last[TICKET], EXCEPTION, "queue", "priority",
        age.cast("int").alias("age_days"),
        F.when(age < 1, "0").when(age < 3, "1-2").when(age < 7, "3-6").when(age < 14, "7-13")
        .when(age < 30, "14-29").otherwise("30+").alias("age_band"),
    )


# From the most specific combination of features to the coarsest.
FEATURE_SETS = (("exception", "age_band"), ("exception",), ("queue", "age_band"), ("age_band",))


def fit_treatment_rates(examples: DataFrame) -> dict[tuple, DataFrame]:
    """Treated examples ``_k_<i>`` and all examples ``_n_<i>`` per value of each combination in :data:`FEATURE_SETS`."""
    return {
        keys: examples.groupBy(*keys).agg(F.sum("treated").alias(f"_k_{i}"), F.count(F.lit(1)).alias(f"_n_{i}"))
        for i, keys in enumerate(FEATURE_SETS)
    }


def score_treatment(candidates: DataFrame, rates: dict[tuple, DataFrame], base_rate: float, prior_weight: float = 20.0) -> DataFrame:
    """Add ``likelihood``: the rate of the candidate's features, each combination shrunk towards the next coarser one.

    A combination's own examples count against ``prior_weight`` examples of the
    coarser rate, the coarsest's against ``base_rate``.  So one more example moves
    a score a little and never switches it to another table.
    """
    scored = candidates
    for i, keys in enumerate(FEATURE_SETS):
        table = rates[keys].select(*[F.col(k).alias(f"_{i}_{k}") for k in keys], f"_k_{i}", f"_n_{i}")
        cond = None
        for k in keys:
            c = scored[k].eqNullSafe(table[f"_{i}_{k}"])
            cond = c if cond is None else cond & c
        scored = scored.join(table, cond, "left").drop(*[f"_{i}_{k}" for k in keys])
    rate = F.lit(float(base_rate))
    for i in reversed(range(len(FEATURE_SETS))):
        treated, all_of = (F.coalesce(f"_{name}_{i}", F.lit(0)) for name in "kn")
        rate = (treated + prior_weight * rate) / (all_of + prior_weight)
    return scored.select(*candidates.columns, rate.alias("likelihood"))


def treatment_likelihood(rows: DataFrame, overrides: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Likelihood that each ticket open on the last date is treated by the next snapshot.

    Learned from every past (ticket, date) pair with a following snapshot:
    treatment rates by exception and stay age, shrunk towards those of coarser
    features.
    """
    features = materialize(ticket_features(rows, overrides))
    examples = materialize(treatment_examples(rows, overrides, features))
    base_rate = examples.agg(F.avg("treated")).first()[0] or 0.0
    rates = fit_treatment_rates(examples)
    last_day = features.agg(F.max(DATE)).first()[0]
    candidates = features.where(F.col(DATE) == F.lit(last_day))
    return score_treatment(candidates, rates, base_rate, prior_weight).select(
        TICKET, DATE, EXCEPTION, "queue", "priority", "age_days", "likelihood"
    )
