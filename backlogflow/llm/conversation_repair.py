"""Repair of chat conversations: the cheapest edits that give each one a valid order of turns.

A valid conversation is empty, or an optional system turn followed by pairs of a
user turn and an assistant turn.  Every turn is reduced to a symbol of its role
and fault.  Re-Pair compresses the symbols of many conversations at once: the
most frequent pair of neighbours becomes a rule until pairs are rare.  Each rule
has one min-plus transfer matrix between the places in a valid conversation,
made from those of its two halves, with the edits behind every entry as a rope;
conversations are then solved by a few matrix steps and share all rules.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK = 4096
RARE = 4

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# Symbols of turns: the role's initial (o: any other), in upper case when truncated; x has to go.
SYMBOLS = "suaoSUAOx"

# Places in a valid conversation: at its start, behind the system turn, behind a user turn, behind an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_AT = {USER: "user", ASSISTANT: "assistant"}


class Step(NamedTuple):
    """The best edits from one place to another: their cost, their rank by text among those from the same place, and the edits.

    All edits of a stretch end with a turn of the conversation, so none is the
    beginning of another, and edits from one place lead to one place only.
    Hence ranks decide between equal costs without spelling out any rope.
    """

    cost: int
    rank: int
    edits: tuple | str


def kept_place(symbol: str, place: int) -> int | None:
    """Where a turn leads if it is kept, or None if it can't follow here."""
    role = symbol.lower()
    if role == "s":
        return SYSTEM if place == START else None
    follows = NEXT_TURN[place]
    return follows if role == ROLE_AT[follows][0] else None


def _ranked(ends: dict[int, tuple[int, object, tuple | str]]) -> list[Step | None]:
    """Steps to the four places from (cost, sort key, edits) of each reachable one."""
    order = {place: rank for rank, place in enumerate(sorted(ends, key=lambda place: ends[place][1]))}
    return [Step(ends[place][0], order[place], ends[place][2]) if place in ends else None for place in range(4)]


def turn_steps(symbol: str) -> list[list[Step | None]]:
    """The transfer matrix of one turn, with up to two turns inserted before it.  An empty symbol allows only insertions."""
    matrix = []
    for start in range(4):
        ends: dict[int, tuple[int, object, tuple | str]] = {}
        place = start
        for inserted in range(3):
            extra = TRUNCATED_COST * symbol.isupper()
            options = [(place, DELETE, DELETE_COST)] if symbol else [(place, "", 0)]
            if symbol and symbol != "x":
                options += [(kept_place(symbol, place), KEEP, extra), (NEXT_TURN[place], REROLE, REROLE_COST + extra)]
            for end, edit, cost in options:
                edits = INSERT * inserted + edit
                if end is not None and (cost + INSERT_COST * inserted, edits) < ends.get(end, (1 << 60,))[:2]:
                    ends[end] = (cost + INSERT_COST * inserted, edits, edits)
            place = NEXT_TURN[place]
        matrix.append(_ranked(ends))
    return matrix


def follow(row: list[Step | None], matrix: list[list[Step | None]]) -> list[Step | None]:
    """One min-plus step: the best edits from the row's place over all places between, ties by the edits' text."""
    ends: dict[int, tuple[int, object, tuple | str]] = {}
    chosen: dict[int, tuple[int, int]] = {}
    for before, steps in zip(row, matrix):
        for place, step in enumerate(steps if before else ()):
            if step and (before.cost + step.cost, before.rank) < chosen.get(place, (1 << 60, 0)):
                chosen[place] = before.cost + step.cost, before.rank
                ends[place] = before.cost + step.cost, (before.rank, step.rank), (before.edits, step.edits)
    return _ranked(ends)


def spelled(edits: tuple | str) -> str:
    """The text of a rope."""
    parts, waiting = [], [edits]
    while waiting:
        edits = waiting.pop()
        if isinstance(edits, str):
            parts.append(edits)
        else:
            waiting += edits[::-1]
    return "".join(parts)


_TURNS = [turn_steps(symbol) for symbol in SYMBOLS]
_END = turn_steps("")
_FIRST: list[Step | None] = [Step(0, 0, ""), None, None, None]


def compress(sequences: list[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: the rules (pairs of earlier symbols, numbered after the plain ones) and every sequence written with them.

    A pair becomes a rule as long as it stands in at least ``RARE`` places.
    """
    number = {symbol: place for place, symbol in enumerate(SYMBOLS)}
    flat = np.array([place for sequence in sequences for place in (*map(number.get, sequence), -1)], np.int64)
    rules: list[tuple[int, int]] = []
    while len(flat) > 1:
        inside = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
        pairs, counts = np.unique(flat[inside] << 32 | flat[inside + 1], return_counts=True)
        if not len(pairs) or counts.max() < RARE:
            break
        pair = int(pairs[counts.argmax()])
        left, right = pair >> 32, pair & 0xFFFFFFFF
        places = inside[(flat[inside] == left) & (flat[inside + 1] == right)]
        if left == right:  # of overlapping places every second one
            order = np.arange(len(places))
            run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) != 1, order, 0))
            places = places[(order - run) % 2 == 0]
        flat[places] = len(SYMBOLS) + len(rules)
        flat = np.delete(flat, places + 1)
        rules.append((left, right))
    return rules, [part.tolist()[:-1] for part in np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]]


def cheapest_edits(conversations: DataFrame) -> DataFrame:
    """``conv``, ``cost`` and ``audit`` from ``conv``, ``block`` and ``symbols``; long conversations have several blocks."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row = None, None

        def ended() -> tuple[object, int, str]:
            best = min((step for step in (follow(row, _END)[place] for place in (START, ASSISTANT)) if step), key=lambda step: step[:2])
            return current, best.cost, spelled(best.edits)

        def batch_of(solved: list[tuple[object, int, str]], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*solved)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], names=["conv", "cost", "audit"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv").type
            coded = batch.column("symbols").dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            rules, written = compress(distinct)
            matrices = list(_TURNS)
            for left, right in rules:
                matrices.append([follow(steps, matrices[right]) for steps in matrices[left]])
            known: dict[int, list[Step | None]] = {}
            solved = []
            for conv, block, sequence in zip(batch.column("conv").to_pylist(), batch.column("block").to_pylist(), coded.indices.to_pylist()):
                if block == 0:
                    if row is not None:
                        solved.append(ended())
                    current, row = conv, known.get(sequence)
                    if row is not None:
                        continue
                    row = _FIRST
                for symbol in written[sequence]:
                    row = follow(row, matrices[symbol])
                if block == 0:
                    known[sequence] = row
            yield batch_of(solved, kind)
        if row is not None:
            yield batch_of([ended()], kind)

    kind = conversations.schema["conv"].dataType.simpleString()
    return conversations.select("conv", "block", "symbols").mapInArrow(solve, f"conv {kind}, cost long, audit string")


def _turns(turns: DataFrame, conversation: str) -> DataFrame:
    """The turns with the columns that give their order: the number, then role and a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col(conversation).alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    )


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("digest").asc()]


def conversation_faults(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per stretch of up to ``BLOCK`` turns: ``conv``, ``block``, the turns' ``symbols`` and counts of faults.

    Texts stay where they are; only their digests and faults are sorted by
    conversation.
    """
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    narrow = _turns(turns, conversation).select(
        "conv", "turn", "role", "digest", (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(*".!?")).alias("open"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
    )
    inside = Window.partitionBy("conv").orderBy(*_order())
    same = Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    placed = narrow.select(
        "*", (F.row_number().over(same) > 1).alias("seen"), (F.row_number().over(inside) - 1).alias("place"),
        F.lag("turn").over(inside).alias("turn_before"), F.lag("initial").over(inside).alias("initial_before"),
    )
    blank, duplicate = F.col("blank"), ~F.col("blank") & F.col("seen")
    truncated = ~F.col("blank") & ~F.col("seen") & F.col("open")
    symbol = F.when(blank | duplicate, "x").when(truncated, F.upper("initial")).otherwise(F.col("initial"))
    pair = F.concat("initial_before", "initial")
    return placed.withColumn("symbol", symbol).groupBy("conv", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda x: x.symbol), "").alias("symbols"),
        F.count_if(blank).alias("blank"), F.count_if(duplicate).alias("duplicate"), F.count_if(truncated).alias("truncated"),
        F.count_if(F.col("place").cast("boolean") & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("turns"),
    )


def conversation_repairs(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, what is wrong with it, and the cheapest repair.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``; a null
    role or text counts as one space, and turns without a number come first.
    Turns with equal numbers are taken by role and text.  Other columns are
    ignored and an empty table gives an empty result.

    ``gaps``: numbers missing between the first and the last turn.  ``blank``,
    ``duplicate`` (role and text seen earlier in the conversation) and
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count each turn's first
    fault.  ``illegal``: neighbours whose roles can't follow each other.
    ``cost`` and ``audit``: the cheapest edits, by their initials in order: Keep
    (0), Rerole to user or assistant (1), Delete (2; blank and duplicate turns have
    to go) and Insert an empty turn (5); a truncated turn that stays costs 5
    more.  Of several the first in alphabetical order is taken.
    """
    blocks = materialize(conversation_faults(turns, conversation))
    width = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns")
    faults = blocks.groupBy(F.col("conv").alias(conversation)).agg(
        F.coalesce(width, F.lit(0)).cast("long").alias("gaps"), *[F.sum(name).cast("long").alias(name) for name in ("blank", "duplicate", "truncated", "illegal")]
    )
    solved = cheapest_edits(blocks.repartition("conv").sortWithinPartitions("conv", "block"))
    return faults.join(solved, F.col(conversation).eqNullSafe(F.col("conv"))).drop("conv")


def repaired_turns(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns that :func:`conversation_repairs` leaves: the conversation's id, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    Every conversation lies in one partition, its turns in order.  A task reads
    them as a stream behind the conversation's edits and holds no more than
    these, however long the conversation.
    """
    plans = repairs.select(F.col(conversation).alias("conv"), "audit")
    rows = _turns(turns, conversation).unionByName(plans, allowMissingColumns=True)
    rows = rows.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *_order())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, edits, done, place, made = None, "", 0, START, 0
        out: list[tuple[object, int, str, str, str]] = []

        def put(role: str, text: str, edit: str, at: int) -> None:
            nonlocal place, made
            out.append((current, made, role, text, edit))
            place, made = at, made + 1

        def insertions() -> None:
            nonlocal done
            while edits[done : done + 1] == INSERT:
                at = NEXT_TURN[place]
                put(ROLE_AT[at], "", INSERT, at)
                done += 1

        def batch_of(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 5
            out.clear()
            kinds = (kind, pa.int64(), pa.string(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv", "place", "role", "text", "edit"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv").type
            for conv, audit, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv", "audit", "role", "text"))):
                insertions()
                if audit is not None:
                    current, edits, done, place, made = conv, audit, 0, START, 0
                    continue
                edit, done = edits[done], done + 1
                if edit == KEEP:
                    put(role, text, KEEP, kept_place(role[0], place))
                elif edit == REROLE:
                    put(ROLE_AT[NEXT_TURN[place]], text, REROLE, NEXT_TURN[place])
            yield batch_of(kind)
        if kind is not None:
            insertions()
            yield batch_of(kind)

    kind = rows.schema["conv"].dataType.simpleString()
    return rows.select("conv", "audit", "role", "text").mapInArrow(
        apply, f"conv {kind}, place long, role string, text string, edit string"
    ).withColumnRenamed("conv", conversation)


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``repaired_sha256`` per conversation with turns: SHA-256 of its lines ``role:text``, for :func:`repaired_turns`."""
    rows = repaired.select(F.col(conversation).alias("conv"), "place", F.concat_ws(":", "role", "text").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None

        def batch_of(ended: list[tuple[object, str]]) -> pa.RecordBatch:
            columns = list(zip(*ended)) or [[], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), pa.array(columns[1], pa.string())], names=["conv", "repaired_sha256"])

        for batch in batches:
            kind, ended = batch.schema.field("conv").type, []
            for conv, place, line in zip(*(batch.column(name).to_pylist() for name in ("conv", "place", "line"))):
                if place == 0:
                    if state is not None:
                        ended.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield batch_of(ended)
        if state is not None:
            yield batch_of([(current, state.hexdigest())])

    kind = rows.schema["conv"].dataType.simpleString()
    return rows.mapInArrow(digest, f"conv {kind}, repaired_sha256 string").withColumnRenamed("conv", conversation)
