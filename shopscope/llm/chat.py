"""Format conversations for training as a prefix tree, so that shared first turns are emitted once.

Conversations are sorted by a path of turn hashes, which is the depth-first order of the tree.
Each then adds only the branch that it doesn't share with the one before.  The tokens of all
branches make one stream per part of the table.  A branch has the position that its first token
has in its conversation, and the intervals of the stream that hold its earlier turns, which are
all it may attend to besides itself.

Every part is a tree of its own, so attention never leaves it: the first conversation of a part is
written whole, also where it shares turns with the last one of the part before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.bpe import encoder, vocabulary
from shopscope.llm.spans import BLOCK_BYTES

#: Bytes of a path that stand for one turn.
KEY_BYTES = 12
#: A formatted turn.  A backslash before a character makes it ordinary text.
TURN = re.compile(r"### ((?:[^\\:]++|\\[\s\S])*+): ((?:[^\\<]++|\\[\s\S]|<(?!/turn>))*+)</turn>\n")
LEARNED_ROLE = "assistant"
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
TURNS = pa.list_(pa.struct([("tokens", pa.int32()), ("learned_first", pa.int32()), ("learned_end", pa.int32())]))
BRANCH = (
    "part int, number long, start long, position long, attends array<struct<first: long, end: long>>, "
    "turns array<struct<tokens: int, learned_first: int, learned_end: int>>, ids array<int>"
)
SAID = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    """Text in which no turn mark is left; ``unescape`` gives the text back."""
    return text.replace("\\", "\\\\").replace("###", "\\###").replace("</turn>", "\\</turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\([\s\S])", r"\1", text)


def parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, and what ends the turn."""
    return f"### {re.sub(r'([\\:#<])', r'\\\1', role)}: ", escape(text), "</turn>\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def whole_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``turns`` in order, and their ``path``.

    Rows of a conversation are ordered by ``turn``, then role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty, and rows without ``conv_id`` make one conversation.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    turns = rows.select("conv_id", F.struct("turn", role, text).alias("row")).groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    key = lambda turn: F.substring(F.sha2(F.concat_ws(" ", F.length(turn.role), turn.role, turn.text), 256), 1, 2 * KEY_BYTES)
    return turns.withColumn("path", F.unhex(F.array_join(F.transform("turns", key), "")))


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same conversations in batches of about a block of text, to bound what is encoded at once."""
    for batch in batches:
        turns = batch.column("turns")
        sizes = pc.binary_length(turns.flatten().field("text")).to_numpy(zero_copy_only=False)
        offsets = turns.offsets.to_numpy()
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[offsets[:-1] - offsets[0]]
        firsts = np.unique(before // BLOCK_BYTES, return_index=True)[1].tolist()
        for first, end in pairwise([*firsts, batch.num_rows]):
            yield batch.slice(first, end - first)


def shared_turns(path: bytes, other: bytes) -> int:
    """How many first turns two paths have in common."""
    steps = min(len(path), len(other)) // KEY_BYTES
    if path[: steps * KEY_BYTES] == other[: steps * KEY_BYTES]:
        return steps
    return next(n for n in range(steps) if path[n * KEY_BYTES : (n + 1) * KEY_BYTES] != other[n * KEY_BYTES : (n + 1) * KEY_BYTES])


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same intervals, with those that touch made one."""
    out: list[tuple[int, int]] = []
    for first, end in spans:
        if out and out[-1][1] == first:
            first = out.pop()[0]
        out.append((first, end))
    return out


def prefix_tree(rows: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation with the branch it adds to the tree, depth first.

    ``part`` and ``number`` give the order; ``start`` is the branch's place in the part's stream of
    tokens, ``position`` its place in the conversation, and ``attends`` the intervals (``first`` up
    to ``end``) of the stream that hold the turns before it.  ``ids`` are the new tokens.  ``turns``
    tells how many belong to each new turn, and from where to where in ``ids`` the loss counts: on
    what an assistant says.  A copy of the conversation before adds no tokens.
    """
    words = vocabulary(tokenizer)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(words), TaskContext.get().partitionId()
        last, stack, number, place = b"", [], 0, 0
        for batch in small(batches):
            paths = batch.column("path").to_pylist()
            shared = [shared_turns(path, before) for before, path in pairwise([last, *paths])]
            last = paths[-1]
            new = [turns[n:] for turns, n in zip(batch.column("turns").to_pylist(), shared, strict=True)]
            texts = [text for turns in new for turn in turns for text in parts(turn["role"], turn["text"])]
            ids = encode.ids(texts, ordinary=True) if texts else []
            sizes = iter(np.array([len(x) for x in ids], np.int64).reshape(-1, 3).tolist())
            starts, positions, attends, added, ends = [], [], [], [], [0]
            for turns, n in zip(new, shared, strict=True):
                del stack[n:]
                starts.append(place)
                positions.append(sum(end - first for first, end in stack))
                attends.append(joined(stack))
                branch, begin = [], place
                for turn in turns:
                    head, body, tail = next(sizes)
                    learned = place - begin + head
                    branch.append((head + body + tail, learned, learned + (body if turn["role"] == LEARNED_ROLE else 0)))
                    stack.append((place, place + head + body + tail))
                    place += head + body + tail
                added.append(branch)
                ends.append(ends[-1] + place - begin)
            numbers = np.arange(number, number + len(paths))
            number += len(paths)
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"),
                pa.array(np.full(len(paths), part, np.int32)),
                pa.array(numbers, pa.int64()),
                pa.array(starts, pa.int64()),
                pa.array(positions, pa.int64()),
                pa.array(attends, SPANS),
                pa.array(added, TURNS),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32))),
            ], names=["conv_id", "part", "number", "start", "position", "attends", "turns", "ids"])

    # Copies of one conversation can be many: the id lets them fall into several parts.
    ordered = whole_conversations(rows).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(grow, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {BRANCH}")


def read_back(tree: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation as the tree holds it: its ``formatted`` text, the ``said`` roles and texts, and the ``learned`` texts.

    Takes the rows in the order of the tree.  For a tree that was stored, restore it first with
    ``tree.repartition("part").sortWithinPartitions("part", "number")``.
    """
    words = vocabulary(tokenizer)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, stack, length = encoder(words).text, [], 0
        for batch in batches:
            names, positions, turns, ids = (batch.column(name) for name in ("conv_id", "position", "turns", "ids"))
            formatted, learned, first, size = [], [], 0, 0
            for row in range(batch.num_rows):
                while length > positions[row].as_py():
                    length -= stack.pop()[0]
                tokens, begin = ids[row].values.to_numpy(), 0
                for turn in turns[row].as_py():
                    end = begin + turn["tokens"]
                    said = unescape(decode(tokens[turn["learned_first"] : turn["learned_end"]].tolist()))
                    stack.append((end - begin, decode(tokens[begin:end].tolist()), said))
                    length, begin = length + end - begin, end
                formatted.append("".join(text for _, text, _ in stack))
                learned.append([said for _, _, said in stack if said])
                size += len(formatted[-1])
                if size > BLOCK_BYTES or row + 1 == batch.num_rows:
                    said = [[{"role": r, "text": t} for r, t in parse(text)] for text in formatted]
                    columns = [names.slice(first, len(said)), pa.array(formatted, pa.string()), pa.array(said, SAID), pa.array(learned, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "said", "learned"])
                    formatted, learned, first, size = [], [], row + 1, 0

    kind = tree.schema["conv_id"].dataType.simpleString()
    return tree.mapInArrow(read, f"conv_id {kind}, formatted string, said array<struct<role: string, text: string>>, learned array<string>")
