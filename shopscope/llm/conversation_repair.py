"""Repair the turns of conversations with the cheapest edits, by a Viterbi search that runs in parallel.

A repaired conversation is an optional system turn and then pairs of a user and an assistant
turn.  The search walks over the turns backwards and keeps, for each state of that pattern,
what the rest costs at least.  Long conversations are cut into chunks.  Each chunk starts from
guessed costs behind its end; passes hand on what its neighbour found until no guess is off
by more than a constant, which changes no decision.  With the costs settled, the edits are
traced forwards, from chunk to chunk in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.operators.ordering import rank_rows
from shopscope.session import shared_dir

CHUNK_TURNS = 8192
#: What edits cost: keeping is free, but a truncated turn that stays costs ``TRUNCATED``.
DELETE, RELABEL, INSERT, TRUNCATED = 2, 1, 5, 5
#: The pattern's states are: nothing yet (0), after a system (1), a user (2) and an assistant turn (3).
#: In each, one role of the pair may come next, which leads to this state.
PAIR_ROLE = ("user", "user", "assistant", "user")
PAIRED = (2, 2, 3, 2)
#: Costs at the end, where an open pair gets the turns that it lacks.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Position of turns that are added after the last one.
END = 1 << 62
#: A turn that must go, in the marks of a chunk.  Others are their role's initial, or ``?``; truncated ones are upper case, or ``!``.
GONE = "-"

Costs = tuple[int, ...]


@lru_cache(100_000)
def step(after: Costs, mark: str) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """The least costs before a turn, less their minimum, and for each state the edits there and the state behind them.

    Of edits that cost the same, the first letter decides: (D)elete, (I)nsert, (K)eep, (R)elabel.
    """
    if mark == GONE:
        return after, tuple(("D", state) for state in range(4))
    extra = TRUNCATED if mark in "SUA!" else 0
    ways = []
    for state in range(4):
        then = PAIRED[state]
        ways.append([(DELETE + after[state], "D", state), (RELABEL + extra + after[then], "R", then)])
        if mark.lower() == PAIR_ROLE[state][0]:
            ways[state].append((extra + after[then], "K", then))
        elif mark in "sS" and state == 0:
            ways[state].append((extra + after[1], "K", 1))
    least = [min(some)[0] for some in ways]
    for _ in range(3):
        least = [min(cost, INSERT + least[PAIRED[state]]) for state, cost in enumerate(least)]
    edits = []
    for at in range(4):
        letters = ""
        while True:
            best = min((way[1:] for way in ways[at] if way[0] == least[at]), default=("Z", at))
            if best[0] < "I" or least[at] != INSERT + least[PAIRED[at]]:
                break
            letters, at = letters + "I", PAIRED[at]
        edits.append((letters + best[0], best[1]))
    return tuple(cost - min(least) for cost in least), tuple(edits)


def costs_before(marks: str, after: Costs, guess: Costs | None = None, found: Costs | None = None) -> Costs:
    """The costs before a chunk; where they meet those of an earlier ``guess``, the rest is as ``found`` then."""
    for mark in reversed(marks):
        if after == guess:
            return found
        after = step(after, mark)[0]
        guess = guess and step(guess, mark)[0]
    return after


def trace(marks: str, after: Costs, state: int) -> Iterator[tuple[str, int]]:
    """The edits of each turn of a chunk entered in ``state``, each with the state before; last, the state left in."""
    choices = []
    for mark in reversed(marks):
        after, edits = step(after, mark)
        choices.append(edits)
    for edits in reversed(choices):
        letters, then = edits[state]
        yield letters, state
        state = then
    yield "", state


@F.udf(T.ArrayType(T.IntegerType()))
def _search(marks, after, given, found):
    """The costs before a chunk, given those behind it; ``found`` came of those in ``after``."""
    return list(costs_before(marks, tuple(given), found and tuple(after), found and tuple(found)))


@F.udf(T.IntegerType())
def _leave(marks, after, state):
    """The state in which a chunk is left."""
    *_, (_, left) = trace(marks, tuple(after), state)
    return left


EDIT = T.StructType([
    T.StructField("place", T.IntegerType()),
    T.StructField("added", T.ArrayType(T.StringType())),
    T.StructField("edit", T.StringType()),
    T.StructField("role", T.StringType()),
])


@F.udf(T.ArrayType(EDIT))
def _edits(marks, after, state, last):
    """What happens at each turn that isn't just deleted, and behind the last one of the conversation."""
    out = []
    for place, (letters, at) in enumerate(trace(marks, tuple(after), state)):
        if place == len(marks):
            letters = "I" * (AT_END[at] // INSERT) if last else ""
        added = []
        for _ in range(letters.count("I")):
            added.append(PAIR_ROLE[at])
            at = PAIRED[at]
        edit = letters[-1:].replace("I", "")
        if added or edit in ("K", "R"):
            out.append((-1 if place == len(marks) else place, added, edit, PAIR_ROLE[at] if edit == "R" else None))
    return out


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    path = shared_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _settle(chunks: DataFrame, given: str, found: str, offset: int, rerun: Column) -> DataFrame:
    """Pass what each chunk ``found`` to ``given`` of the neighbour ``offset`` further on, until all agree.

    ``rerun`` computes ``found`` anew from ``_new``, the neighbour's.
    """
    while True:
        news = chunks.select("_conv", (F.col("number") + offset).alias("number"), F.col(found).alias("_new"))
        chunks = chunks.join(news, ["_conv", "number"], "left").withColumn("_new", F.coalesce("_new", given))
        chunks = chunks.withColumns({found: rerun, given: F.col("_new"), "_off": F.col("_new") != F.col(given)}).drop("_new")
        chunks = _stored(chunks, "chunks")
        settled = chunks.where("_off").isEmpty()
        chunks = chunks.drop("_off")
        if settled:
            return chunks


def _in_parts(chunks: DataFrame, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Settle only the chunks of conversations that have several."""
    long = chunks.where("chunks > 1")
    return chunks if long.isEmpty() else chunks.where("chunks = 1").unionByName(settle(long))


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``position`` in the conversation and first ``fault``: blank, duplicate, truncated or null."""
    order = [F.col("turn").isNotNull(), "turn", "role", F.md5("text"), F.monotonically_increasing_id()]
    rows = _stored(rank_rows(turns, order, ["_conv"], "position"), "turns")
    firsts = rows.groupBy("_conv", "role", F.md5("text")).agg(F.min("position").alias("position")).select("_conv", "position", F.lit(True).alias("_first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.join(firsts, ["_conv", "position"], "left").withColumn("fault", fault).drop("_first")


def repair(turns: DataFrame, size: int = CHUNK_TURNS) -> DataFrame:
    """The turns of each conversation with the cheapest edits that make it well formed.

    One row per row of ``turns``: ``conv_id``, ``position`` (their order), ``turn``, ``role``, ``text``,
    ``fault``, ``added`` (roles of the turns inserted before it, which have no text), ``edit`` (D, K or R)
    and ``repaired_role`` (null if deleted).  Turns added at the end have a row of their own, which has
    no ``turn``, ``role``, ``text`` or ``edit``.

    Null roles and texts count as one space, null turns come first, equal turns are ordered by
    role and text, and a null ``conv_id`` is a conversation like others.  Repeated rows are
    duplicates; other columns are ignored.  Conversations may be of any length: no task holds one.
    """
    turns = turns.select(
        F.to_json(F.struct("conv_id")).alias("_conv"), "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    rows = _stored(find_faults(turns), "faults")
    initial = F.substring("role", 1, 1)
    mark = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    mark = F.when(F.col("fault") == "truncated", F.translate(F.upper(mark), "?", "!")).when(F.col("fault").isNotNull(), GONE).otherwise(mark)
    pieces = F.array_sort(F.collect_list(F.struct("position", mark.alias("mark"))))
    chunks = rows.groupBy("_conv", F.floor(F.col("position") / size).alias("chunk")).agg(
        F.array_join(F.transform(pieces, lambda piece: piece.mark), "").alias("marks"), F.first("conv_id").alias("conv_id")
    )
    # Chunks of nothing but deleted turns change no state, so their neighbours are taken to meet.
    chunks = _stored(chunks.where(F.translate("marks", GONE, "") != ""), "chunks")
    by = Window.partitionBy("_conv")
    numbers = chunks.select("_conv", "chunk", F.row_number().over(by.orderBy("chunk")).alias("number"), F.count("*").over(by).alias("chunks"))
    end = F.array(*map(F.lit, AT_END))
    chunks = chunks.join(numbers, ["_conv", "chunk"]).withColumn("after", end)
    chunks = _stored(chunks.withColumn("before", _search("marks", "after", "after", F.lit(None).cast("array<int>"))), "chunks")
    chunks = _in_parts(chunks, lambda some: _settle(some, "after", "before", -1, _search("marks", "after", "_new", "before")))
    chunks = chunks.withColumn("state", F.lit(0))
    chunks = _in_parts(chunks, lambda some: _settle(some.withColumn("left", _leave("marks", "after", "state")), "state", "left", 1, _leave("marks", "after", "_new")).drop("left"))
    edits = chunks.select("_conv", "conv_id", "chunk", _edits("marks", "after", "state", F.col("number") == F.col("chunks")).alias("edits"))
    edits = edits.select("_conv", "conv_id", "chunk", F.inline("edits"))
    edits = _stored(edits.withColumn("position", F.when(F.col("place") < 0, END).otherwise(F.col("chunk") * size + F.col("place"))), "edits")
    done = rows.join(edits.where("place >= 0").select("_conv", "position", "added", "edit", F.col("role").alias("_new")), ["_conv", "position"], "left")
    none = F.array().cast("array<string>")
    done = done.select(
        "_conv", "conv_id", "position", "turn", "role", "text", "fault", F.coalesce("added", none).alias("added"), F.coalesce("edit", F.lit("D")).alias("edit"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("_new")).alias("repaired_role"),
    )
    tails = edits.where("place < 0").select("_conv", "conv_id", "position", "added")
    return done.unionByName(tails, allowMissingColumns=True)


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """What is known of a conversation while its turns stream by."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns: list[int] = []
        self.distinct = self.illegal = self.cost = 0
        self.role: str | None = None
        self.audit: list[str] = []
        self.repaired = sha256()
        self.joint = b""

    def say(self, role: str, text: str) -> None:
        self.repaired.update(self.joint + f"{role}:{text}".encode())
        self.joint = b"\n"

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, added: list[str], edit: str | None, repaired_role: str | None) -> None:
        for missing in added:
            self.say(missing, "")
        self.audit.append("I" * len(added) + (edit or ""))
        self.cost += INSERT * len(added)
        if edit is None:
            return
        if turn is not None and self.turns[1:] != [turn]:
            self.turns = [*self.turns[:1], turn] if self.turns else [turn, turn]
            self.distinct += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        if fault:
            self.faults[fault] += 1
        if edit == "D":
            self.cost += DELETE
            return
        self.cost += (RELABEL if edit == "R" else 0) + (TRUNCATED if fault else 0)
        self.say(repaired_role, text)

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation in the result of ``repair``: its faults, the edits and a digest of the repaired turns.

    ``gaps`` counts missing numbers between the first and last ``turn``, ``illegal`` neighbouring turns
    whose roles may not follow each other, ``audit`` lists the letters of all edits in order, and
    ``repaired_sha256`` is of the lines ``role:text``.  Turns stream through a task in order.
    """
    columns = ["turn", "role", "text", "fault", "added", "edit", "repaired_role"]
    kind = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.select("_conv", "conv_id", F.col("turn").cast("long"), *columns[1:], "position")
    ordered = ordered.repartition("_conv").sortWithinPartitions("_conv", "position").drop("position")
    schema = f"conv_id {kind}, {SUMMARY}"

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)), pa.schema(kinds))

        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        kinds: list[tuple] = []
        now, conv_id, summary, done = None, None, None, []
        for part in batches:
            kinds = kinds or [("conv_id", part.schema.field("conv_id").type), *((n, pa.int64()) for n in names[1:7]), (names[7], pa.string()), (names[8], pa.string())]
            for key, conversation, *values in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if key != now:
                    if summary:
                        done.append((conv_id, *summary.row()))
                    now, conv_id, summary = key, conversation, _Summary()
                summary.add(*values)
            if done:
                yield batch(done)
                done = []
        if summary:
            yield batch([(conv_id, *summary.row())])

    return ordered.mapInArrow(stream, schema)
