"""Token ids of whole texts, with each distinct stretch of text encoded once per worker.

Both supported kinds of tokenizer never join characters across a space that
stands before a visible character, so a text can be cut there and its pieces
looked up. Where a tokenizer keeps white space, a space that is followed by more
white space stays inside its piece.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a worker remembers, about 200 bytes each.
REMEMBERED = 1_000_000
#: New pieces that go to the tokenizer at once.
AT_ONCE = 20_000
#: Words whose ids a worker remembers to put together new pieces.
WORDS_REMEMBERED = 300_000

#: Texts in ASCII and Latin letters, for which WORD needs no table of letters.
LATIN = re.compile("[\0-\x7fÀ-ʯ]*")
#: Where byte-level vocabularies cut such texts into words.
WORD = re.compile(
    "'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ʯ]+| ?[0-9]+| ?[^\t-\r A-Za-zÀ-ÖØ-öø-ʯ0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
#: A space at which a text may be cut if its tokenizer keeps white space.
CUT = re.compile(r" (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, for whole texts on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceMemory:
    """What ``find`` makes of each piece of a text, kept for pieces that occur again.

    ``find`` takes pieces and returns bytes for each, or None where a piece can't stand
    alone. A piece that starts with a space begins a text, the others follow a space.
    """

    def __init__(self, find: Callable[[list[str]], list[bytes | None]]) -> None:
        self.find = find
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, pieces: list[str]) -> list[bytes | None]:
        """The bytes of each piece."""
        found: list[bytes | None] = list(map(self.recent.get, pieces))
        missing = [i for i, x in enumerate(found) if x is None]
        if len(self.recent) + len(missing) > REMEMBERED // 2:
            # Pieces that still occur move over from the older half; the others go with it.
            self.older, self.recent = self.recent, {}
        new = []
        for i in missing:
            if (x := self.older.get(pieces[i])) is None:
                new.append(i)
            else:
                found[i] = self.recent[pieces[i]] = x
        for at in range(0, len(new), AT_ONCE):
            part = new[at : at + AT_ONCE]
            for i, x in zip(part, self.find([pieces[i] for i in part]), strict=True):
                if x is not None:
                    found[i] = self.recent[pieces[i]] = x
        return found

    def of_texts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The bytes of all pieces of all texts, in order, and where each text starts among them; a null text counts as empty."""
        split = pc.split_pattern(texts.fill_null(""), " ")
        starts = np.asarray(split.offsets)
        pieces = split.flatten()
        later = np.ones(len(pieces), bool)
        later[starts[:-1]] = False
        known = pieces.filter(pa.array(later)).dictionary_encode()
        first = strings(pieces.take(pa.array(starts[:-1])))
        places = np.empty(len(pieces), np.int64)
        places[later] = np.asarray(known.indices)
        places[starts[:-1]] = len(known.dictionary) + np.arange(len(first))
        values = self.look_up(strings(known.dictionary)) + self.look_up([" " + x for x in first])
        return pa.array(values, pa.large_binary()).take(pa.array(places)), starts


def strings(values: pa.Array) -> list[str]:
    """The values as a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def bounds(values: pa.Array) -> np.ndarray:
    """Where each value of a fresh large_binary array starts in its data, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        from tokenizers import pre_tokenizers

        self.tokenizer = load_tokenizer(path)
        self.drops_space = not len(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        cut = self.tokenizer.pre_tokenizer
        self.byte_level = (
            self.tokenizer.normalizer is None and isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space
        )
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.special = re.compile("|".join(re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.word = lru_cache(WORDS_REMEMBERED)(self._word)
        self.memory = PieceMemory(self._pieces)

    def whole(self, texts: list[str]) -> list[bytes]:
        """Encode texts directly."""
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """Ids of a word of a byte-level vocabulary, by the tokenizer's model alone."""
        if word.isalpha() and word.isascii():
            shown = word
        elif word[1:].isalpha() and word.isascii() and word[0] == " ":
            shown = self.letters[32] + word[1:]
        else:
            shown = word.encode().decode("latin-1").translate(self.letters)
        ids = [x.id for x in self.model.tokenize(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pieces(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of new pieces; None if a token may hold the space before a piece and white space in it."""
        out: list[bytes | None] = [None] * len(pieces)
        others = []
        for i, x in enumerate(pieces):
            if not self.drops_space and (not x or (x[0] != " " and x[0].isspace())):
                continue
            text = x[1:] if x[:1] == " " else " " + x
            if not self.byte_level or not (x.isascii() or LATIN.fullmatch(x)) or self.special.search(x):
                others.append((i, text))
            elif x.isalpha():
                out[i] = self.word(text)
            elif x[-1] in ",.;:!?" and x[:-1].isalpha():
                out[i] = self.word(text[:-1]) + self.word(x[-1])
            else:
                out[i] = b"".join(map(self.word, WORD.findall(text)))
        for (i, _), ids in zip(others, self.whole([x for _, x in others]), strict=True):
            out[i] = ids
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        ids, starts = self.memory.of_texts(texts)
        ends = bounds(ids)[starts]
        data = memoryview(ids.buffers()[2] or b"")
        out = [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        if ids.null_count:
            gaps = np.flatnonzero(np.asarray(ids.is_null()))
            for i in np.unique(np.searchsorted(starts, gaps, "right") - 1).tolist():
                first, *rest = CUT.split(texts[i].as_py())
                out[i] = b"".join(self.memory.look_up([" " + first, *rest]))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return Encoder(path)
