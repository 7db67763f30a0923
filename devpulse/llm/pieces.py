"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

A text starts as single characters. An agenda holds every pair of neighbours that
together are a piece of the vocabulary, ordered by the piece's score and then from
left to right. The best pair is joined, the pairs with its new neighbours enter the
agenda, and this goes on until no pair is left. Characters that the vocabulary lacks
become the pieces of their UTF-8 bytes.

No piece has a word space after another character or a line end beside one, so a text
falls into stretches that are encoded on their own. Each has its own agenda, and all
stretches of a batch take their steps together. A worker encodes a stretch once, holds
it against the sentencepiece library, and remembers it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from devpulse.llm.text import map_batches

#: How sentencepiece writes a space, and the stretches that no piece reaches across.
SPACE = "▁"
STRETCH = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
#: Longest stretch, in characters, that is encoded together with others and remembered; longer ones have a heap as agenda.
SHORT = 60
#: Stretches that a worker remembers.
REMEMBERED = 1_000_000
#: Place in the agenda of a pair that is no piece, and the symbol beyond both ends of a stretch.
NEVER = 2**31 - 1


class PieceEncoder:
    """Piece ids of texts as little-endian unsigned 32-bit integers.

    A symbol is a number: pieces come first, in the order of their scores, so that a
    pair's place in the agenda is the symbol it becomes; then every other character.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        plain.sort(key=sp.get_score, reverse=True)
        names = list(map(sp.id_to_piece, plain))
        self.symbol = symbol = {x: n for n, x in enumerate(names)}
        if any(SPACE in x.lstrip(SPACE) or "\n" in x or not symbol.keys() >= set(x) for x in names):
            raise ValueError("the vocabulary does not keep words and lines apart, or lacks characters of its pieces")
        self.ids = np.array(plain, "<u4")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.of_character = len(names) + np.arange(0x110000)
        for x, n in symbol.items():
            if len(x) == 1:
                self.of_character[ord(x)] = n
        pairs = {(symbol[x[:i]], symbol[x[i:]]): n for n, x in enumerate(names) for i in range(1, len(x)) if x[:i] in symbol and x[i:] in symbol}
        keys = np.array([a << 32 | b for a, b in pairs])
        order = np.argsort(keys)
        self.pairs, self.joined = np.r_[keys[order], 2**63 - 1], np.r_[np.array(list(pairs.values()))[order], NEVER]
        self.known: dict[str, bytes] = {}

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the agenda of each pair of symbols."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.joined[at], NEVER)

    def _ids(self, symbols: list[int]) -> bytes:
        out: list[int] = []
        for n in symbols:
            out.extend([self.ids[n]] if n < len(self.ids) else [self.bytes[b] for b in chr(n - len(self.ids)).encode()])
        return np.array(out, "<u4").tobytes()

    def _encode_together(self, stretches: list[str]) -> dict[str, bytes]:
        """Take the best pair of every stretch, again and again.

        A step makes each stretch one symbol shorter, so those of equal length form a
        matrix, and stretches that start at the next length join it after the step.
        """
        by_length: dict[int, list[str]] = {}
        for x in stretches:
            by_length.setdefault(len(x), []).append(x)
        found: dict[str, bytes] = {}
        names = np.empty(0, object)
        symbols = agenda = np.empty((0, 0), np.int64)
        for length in range(max(by_length, default=0), 0, -1):
            if new := by_length.get(length):
                own = self.of_character[np.frombuffer("".join(new).encode("utf-32-le"), "<u4")].reshape(-1, length)
                own = np.pad(own, ((0, 0), (1, 1)), constant_values=NEVER)
                places = self._places(own[:, :-1], own[:, 1:])
                symbols, agenda = (np.concatenate([x, y]) if len(x) else y for x, y in ((symbols, own), (agenda, places)))
                names = np.r_[names, np.array(new, object)]
            if not len(names):
                continue
            best = agenda.argmin(axis=1)  # the leftmost of equal ones
            rows = np.arange(len(names))
            place = agenda[rows, best]
            over = place == NEVER
            ended = symbols[over, 1:-1]
            whole = (ended < len(self.ids)).all(axis=1)
            packed = self.ids[ended[whole]].tobytes()
            found.update((x, packed[i : i + 4 * length]) for x, i in zip(names[over][whole], range(0, len(packed), 4 * length)))
            found.update((x, self._ids(s)) for x, s in zip(names[over][~whole], ended[~whole].tolist()))
            names, symbols, agenda, best, place = (x[~over] for x in (names, symbols, agenda, best, place))
            rows = np.arange(len(names))
            symbols[rows, best] = place
            symbols = symbols[np.arange(length + 2) != best[:, None] + 1].reshape(-1, length + 1)
            agenda = agenda[np.arange(length + 1) != best[:, None]].reshape(-1, length)
            agenda[rows, best - 1] = self._places(symbols[rows, best - 1], place)
            agenda[rows, best] = self._places(place, symbols[rows, best + 1])
        return found

    def _encode_long(self, stretch: str) -> bytes:
        """Take the best pair from a heap until none is left."""
        symbol = self.symbol
        parts = list(stretch)  # a joined part stands at its first place; its other places are empty
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(symbol[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in symbol]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != len(pair):
                continue  # one of the two has been joined with another part since
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + parts[k]) in symbol:
                    heappush(agenda, (symbol[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + pair) in symbol:
                heappush(agenda, (symbol[new], h, new))
        return self._ids([symbol[x] if x in symbol else len(self.ids) + ord(x) for x in parts if x])

    def _learn(self, stretches: set[str]) -> dict[str, bytes]:
        """Encode new stretches and hold them against the library; returns those too long to remember."""
        new = [x for x in stretches if x not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(stretches)
        short = self._encode_together([x for x in new if len(x) <= SHORT])
        long = {x: self._encode_long(x) for x in new if len(x) > SHORT}
        both = short | long
        # Behind a line end, as the library puts a space of its own before a text.
        before = np.array(self.library.encode("\n"), "<u4").tobytes()
        theirs = self.library.encode([f"\n{x}" for x in both], num_threads=1)
        if np.fromiter(chain.from_iterable(theirs), "<u4").tobytes() != b"".join([before + ids for ids in both.values()]):
            wrong = next(x for (x, ids), y in zip(both.items(), theirs, strict=True) if before + ids != np.array(y, "<u4").tobytes())
            raise ValueError(f"sentencepiece encodes {wrong!r} in another way")
        self.known |= short
        return long

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; a null text has none."""
        split = [STRETCH.findall(self.library.normalize(x)) if x else [] for x in texts]
        long = self._learn(set().union(*split))
        ids = (self.known | long if long else self.known).__getitem__
        return [b"".join(map(ids, x)) for x in split]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Piece ids of every text, and the text that they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` is the path of a sentencepiece model that every worker can
    read. Returns ``doc_id``, ``ids`` (without begin or end) and ``decoded``. A null or empty text has no ids and decodes to an
    empty one. Rows that repeat an id or have none are encoded each.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = piece_encoder(vocabulary)
        ids = [np.frombuffer(x, "<i4") for x in encoder.encode(batch.column("text").to_pylist())]
        decoded = [encoder.library.decode(x.tolist()) if len(x) else "" for x in ids]
        ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
        return pa.record_batch([batch.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, ids array<int>, decoded string")
