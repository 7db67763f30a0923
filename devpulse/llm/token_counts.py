"""Exact token counts of every prefix of a document.

The count of a prefix follows from a shorter one: its last token is the only one
that ends there and that merging leaves next to the last token before it. So one
pass over a word gives the counts of all its prefixes, and one over its words
those of a text. The table of these counts answers how long a text is, where to
cut it and whether a part fits, without encoding the text again.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.text import map_batches
from devpulse.llm.tokens import LATIN, WORDS_REMEMBERED, PieceMemory, bounds, byte_letters, load_tokenizer

#: Characters that the tokenizer takes as white space.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Endings that are words of their own only when complete.
ENDING = re.compile("'(?:re|ve|ll)")
#: Pairs of tokens that a worker remembers.
PAIRS = 500_000


class PrefixCounter:
    """Token counts of all prefixes, for a merge vocabulary that drops white space."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        self.end = model["end_of_word_suffix"] or ""
        made = ["".join(x) for x in model["merges"]]
        #: Tokens by number; those that merges make follow the others, in the order of the merges.
        self.number = {x: i for i, x in enumerate(model["vocab"].keys() - set(made))}
        self.halves = [(i, i) for i in range(len(self.number))]
        self.merged: dict[tuple[int, int], int] = {}
        for token, (a, b) in zip(made, model["merges"], strict=True):
            pair = self.number[a], self.number[b]
            self.merged[pair] = self.number[token] = len(self.halves)
            self.halves.append(pair)
        self.tokens = ahocorasick.Automaton()
        for token in {x.removesuffix(self.end) for x in self.number}:
            self.tokens.add_word(token, (len(token), self.number.get(token, -1), self.number.get(token + self.end, -1)))
        self.tokens.make_automaton()
        self.special = re.compile("|".join(re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.letters = byte_letters()
        self.stay_apart = lru_cache(PAIRS)(self._stay_apart)
        self.word = lru_cache(WORDS_REMEMBERED)(self._word)
        self.memory = PieceMemory(lambda pieces: [self.piece(x.removeprefix(" ")) for x in pieces])

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves two tokens side by side: undo their merges, latest first, and look for an earlier one across the border."""
        limit = len(self.halves)
        while True:
            if self.merged.get((a, b), limit) < limit:
                return False
            left, right = self.halves[a][1], self.halves[b][0]
            if a > b and left != a or right == b:
                if left == a:
                    return True
                limit, a = a, left
            else:
                limit, b = b + 1, right

    def _word(self, word: str) -> list[int]:
        """Tokens of each prefix of a word in the vocabulary's letters, from one letter on."""
        size = len(word)
        last, inner, counts = [-1] * (size + 1), [0] * (size + 1), [0] * size
        stay_apart = self.stay_apart
        for at, (length, inside, final) in self.tokens.iter(word):
            start = at + 1 - length
            before = last[start]
            # As the end of a word, and as the inside of a longer one.
            if final >= 0 and not counts[at] and (not start or stay_apart(before, final)):
                counts[at] = inner[start] + 1
            if inside >= 0 and last[at + 1] < 0 and (not start or stay_apart(before, inside)):
                last[at + 1] = inside
                inner[at + 1] = inner[start] + 1
        if ENDING.fullmatch(word):
            counts[1] = 2
        return counts

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _plain(self, text: str) -> list[int]:
        """Tokens of each prefix, from the empty one on, of a text without white space and special strings."""
        normal = self._normal(text)
        counts = [0]
        for word, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            found = self.word(word)
            if len(found) > b - a:  # letters of several bytes
                found = [found[n - 1] for n in accumulate(len(x.encode()) for x in normal[a:b])]
            before = counts[-1]
            counts += [before + n for n in found]
        if text.isascii() or (len(normal) == len(text) and unicodedata.is_normalized("NFC", text)):
            return counts
        # A character written as several code points counts where it ends.
        out, start, end = [0], 0, 0
        for i in range(1, len(text) + 1):
            if i == len(text) or not self._continues(text[start:i], text[i]):
                end += len(self._normal(text[start:i]))
                start = i
            out.append(counts[end])
        return out

    @staticmethod
    def _continues(character: str, code_point: str) -> bool:
        """Whether a code point belongs to the character before it."""
        if unicodedata.combining(code_point):
            return True
        return len(unicodedata.normalize("NFC", character + code_point)) <= len(unicodedata.normalize("NFC", character))

    def piece(self, piece: str) -> bytes:
        """Tokens of each prefix of a piece, from the empty one on, as 32-bit integers."""
        rest = piece.rstrip(",.;:!?")
        if rest.isalpha() and len(piece) - len(rest) < 2 and (rest.isascii() or LATIN.fullmatch(rest)) and "İ" not in rest:
            # The most frequent case: one word, perhaps with a mark after it.
            word = rest.lower()
            if word.isascii():
                counts = self._word(word)
            else:
                found = self._word(word.encode().decode("latin-1").translate(self.letters))
                counts = [found[n - 1] for n in accumulate(len(x.encode()) for x in word)]
            if rest != piece:
                counts = [*counts, counts[-1] + 1]
            return struct.pack(f"<{len(counts) + 1}i", 0, *counts)
        out: list[int] = []
        before = 0
        for part in SPACE.split(piece):
            counts, at = [0], 0
            for special in self.special.finditer(part):
                # Until it is complete, a special string is ordinary text.
                found = self._plain(part[at : special.end()])
                whole = self._plain(part[at : special.start()])[-1] + 1
                counts += [counts[-1] + n for n in found[1:-1]] + [counts[-1] + whole]
                at = special.end()
            counts += [counts[-1] + n for n in self._plain(part[at:])[1:]]
            out += [before + n for n in counts]
            before = out[-1]
        return np.array(out, np.int32).tobytes()

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """The table of each text; a null text counts as empty."""
        for space in "\n\r\t":
            texts = pc.replace_substring(texts, space, " ")
        found, starts = self.memory.of_texts(texts)
        ends = bounds(found) // 4
        counts = np.frombuffer(found.buffers()[2], np.int32, ends[-1]).copy()
        before = np.concatenate([[0], np.cumsum(counts[ends[1:] - 1])])
        before = before[:-1] - np.repeat(before[starts[:-1]], np.diff(starts))
        counts += np.repeat(before, np.diff(ends)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), pa.array(counts))


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The worker's counter for a vocabulary file."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The prefix table of every document.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    vocabulary file of a tokenizer that drops white space. Returns ``doc_id``,
    ``n_bytes`` of the text in UTF-8 and ``prefix_tokens``: the tokens of the first 0, 1, 2
    and so on characters, up to the whole text. A cut inside a character that is written as several
    code points counts as one before it. A null text counts as empty; its table is a single 0. Rows that
    repeat an id are counted each.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tables = prefix_counter(tokenizer).tables(batch.column("text"))
        return pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), tables], ["doc_id", "n_bytes", "prefix_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return map_batches(sized, run, "doc_id long, n_bytes long, prefix_tokens array<int>")


def total_tokens(table: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(table, -1).cast("long")


def characters_within(table: Column, budget: int) -> Column:
    """The most characters, from the start, that fit into ``budget`` tokens."""
    return F.array_max(F.transform(table, lambda n, i: F.when(n <= budget, i)))
