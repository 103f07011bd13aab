"""Byte-pair token ids of whole batches of texts, with most pre-tokens looked up instead of merged.

A byte-level tokenizer first cuts a text into pre-tokens (a word with the space
before it, a number, punctuation, white space) and then merges the bytes of each.
Many pre-tokens are vocabulary strings that encode alone as one token.  Which ones is
proved once, before the job, by encoding every vocabulary string.  In the job the
pre-tokens of a block are found with array operations, proved strings are looked up,
and only the distinct others are merged.
"""

from __future__ import annotations

import json
import sys
import unicodedata
import zlib
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from shopscope.llm.spans import span_hashes

LETTER, NUMBER, SPACE, OTHER, END = range(5)
#: Characters with the Unicode property White_Space.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Merged pre-tokens that a worker remembers between blocks.
REMEMBERED = 100_000


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """The class of every code point.

    Characters that Python's Unicode tables don't know yet are read off the tokenizer: a
    letter joins "a" in one pre-token, a number joins "1".  Code points from 0x34000 on are neither.
    """
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    names = [unicodedata.category(chr(code)) for code in range(0x34000)]
    table[:0x34000] = [kinds.get(name[0], OTHER) for name in names]
    unknown = np.array([code for code, name in enumerate(names) if name == "Cn"])
    for some in np.array_split(unknown, 50):
        for probe, kind in (("a", LETTER), ("1", NUMBER)):
            found = tokenizer.pre_tokenizer.pre_tokenize_str("\n".join(probe + chr(code) for code in some))
            joined = [start // 3 for _, (start, end) in found if end - start == 2 and start % 3 == 0]
            table[some[joined]] = kind
    table[SPACES] = SPACE
    return table


def pre_tokens(texts: list[str], classes: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, their code points, and the start, end and first index per text of all pre-tokens."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    kinds = classes[codes]
    kinds[offsets[1:] - 1] = END
    before = np.concatenate([[np.uint8(END)], kinds[:-1]])
    after = np.concatenate([kinds[1:], [np.uint8(END)]])
    begins = kinds != before
    begins[1:] &= ~((codes[:-1] == 0x20) & (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != END))
    begins |= (kinds == SPACE) & (after != SPACE) & (after != END)
    begins |= kinds == END
    # Contractions: an apostrophe that starts a pre-token takes s, t, m, d, re, ve or ll with it.
    marks = np.flatnonzero((codes == 0x27) & begins)
    if len(marks):
        one, two = codes[np.minimum(marks + 1, len(codes) - 1)], codes[np.minimum(marks + 2, len(codes) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
        begins[marks[short | long] + 1] = False
        begins[marks[short] + 2] = True
        begins[marks[long] + 3] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(codes))
    real = kinds[starts] != END
    starts, ends = starts[real], ends[real]
    return joined, codes, starts, ends, np.searchsorted(starts, offsets)


class Vocabulary:
    """A byte-level tokenizer file, with the vocabulary strings proved to encode alone as one token.

    Made once, where the job is planned, and sent to the tasks.  The file must number its
    tokens in the order of their merges, which lets the rest be merged by rank.
    """

    def __init__(self, path: str):
        self.file = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self.file)
        added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.added = tuple(sorted(added))
        ids = {text: i for text, i in tokenizer.get_vocab().items() if text not in added}
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in json.loads(self.file)["model"]["merges"]]
        if [ids["".join(pair)] for pair in merges] != list(range(256, 256 + len(merges))):
            raise ValueError(f"{path} does not number its tokens in the order of their merges")
        letters = byte_letters()
        self.ranks = {bytes(letters[c] for c in text): i for text, i in ids.items()}
        classes = character_classes(tokenizer)
        self.classes = zlib.compress(classes.tobytes(), 1)
        texts = [text for text in (t.decode("utf-8", "replace") for t in self.ranks) if "\ufffd" not in text]
        proved = []
        for first in range(0, len(texts), 1000):  # in parts, as each encoding takes much memory
            some = texts[first : first + 1000]
            encoded = tokenizer.encode_batch(some, add_special_tokens=False)
            proved += [(text, found.ids[0]) for text, found in zip(some, encoded, strict=True) if len(found.ids) == 1]
        _, codes, starts, ends, firsts = pre_tokens([text for text, _ in proved], classes)
        alone = np.diff(firsts) == 1
        hashes = span_hashes(codes, starts, ends)[firsts[:-1][alone]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for _, i in proved], np.uint32)[alone][order]


@lru_cache(1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a tokenizer file, proved once in a process."""
    return Vocabulary(path)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it can be seen, else one from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes blocks of texts in one task, exactly as the tokenizer file does by default."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.classes = np.frombuffer(zlib.decompress(vocabulary.classes), np.uint8)
        whole = tiktoken.Encoding("merges", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.merge = whole.encode_ordinary
        self.bytes = {i: text for text, i in vocabulary.ranks.items()}
        self.merged: dict[int, list[int]] = {}

    def _distinct(self, joined: str, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """For the distinct pre-tokens: the id of the proved ones (else -1), and the merged ids of the others."""
        known = self.vocabulary.hashes
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        single = np.where(known[at] == hashes, self.vocabulary.ids[at].astype(np.int64), -1)
        rest = np.flatnonzero(single < 0)
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        merged, merge, out = self.merged, self.merge, []
        for key, start, end in zip(hashes[rest].tolist(), starts[rest].tolist(), ends[rest].tolist(), strict=True):
            ids = merged.get(key)
            if ids is None:
                ids = merged[key] = merge(joined[start:end])
            out.append(ids)
        return single, out

    def _special(self, texts: list[str]) -> dict[int, list[int]]:
        """Texts that hold a special string go through the tokenizer as they are."""
        rows = [row for row, text in enumerate(texts) if any(a in text for a in self.vocabulary.added)]
        if not rows:
            return {}
        tokenizer = _tokenizer(self.vocabulary.file)
        return {row: tokenizer.encode(texts[row], add_special_tokens=False).ids for row in rows}

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        special = self._special(texts)
        joined, codes, starts, ends, firsts = pre_tokens(["" if i in special else t for i, t in enumerate(texts)], self.classes)
        hashes, first, which = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        single, rest = self._distinct(joined, hashes, starts[first], ends[first])
        sizes = np.ones(len(hashes), np.int64)
        sizes[single < 0] = [len(ids) for ids in rest]
        sums = np.concatenate([[0], np.cumsum(sizes[which])])
        counts = sums[firsts[1:]] - sums[firsts[:-1]]
        for row, ids in special.items():
            counts[row] = len(ids)
        return counts

    def text(self, ids: list[int]) -> str:
        """The text that ordinary tokens stand for."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def ids(self, texts: list[str], ordinary: bool = False) -> list[np.ndarray]:
        """The token ids of each text; special strings in it are ordinary text if asked for."""
        special = {} if ordinary else self._special(texts)
        joined, codes, starts, ends, firsts = pre_tokens(["" if i in special else t for i, t in enumerate(texts)], self.classes)
        hashes, first, which = np.unique(span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        single, rest = self._distinct(joined, hashes, starts[first], ends[first])
        sizes = np.ones(len(hashes), np.int64)
        sizes[single < 0] = [len(ids) for ids in rest]
        pool = np.zeros(sizes.sum(), np.uint32)
        begins = np.cumsum(sizes) - sizes
        pool[begins[single >= 0]] = single[single >= 0]
        several = np.repeat(single < 0, sizes)
        pool[several] = np.fromiter(chain.from_iterable(rest), np.uint32, int(several.sum()))
        lengths = sizes[which]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        out = pool[np.repeat(begins[which] - sums[:-1], lengths) + np.arange(sums[-1])]
        rows = np.split(out, sums[firsts[1:-1]])
        for row, ids in special.items():
            rows[row] = np.array(ids, np.uint32)
        return rows


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this worker process, which keeps what it has merged from task to task."""
    if vocabulary.file not in _encoders:
        _encoders.clear()
        _encoders[vocabulary.file] = Encoder(vocabulary)
    return _encoders[vocabulary.file]


@lru_cache(2)
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_str(file)
