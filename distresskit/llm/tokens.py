"""Token ids of whole texts, from a byte-level BPE file of the ``tokenizers`` library.

Byte-level BPE never joins what stands before a space or a line break with what
follows it, as long as no other white space is next to it. So texts are cut there, and each distinct piece of a block is looked up once. A new piece is
cut into the tokenizer's own word pattern, and the library's model encodes the
words not seen before. Results equal encoding texts whole, several times as fast.
"""

from __future__ import annotations

import ctypes
import gc
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps
from itertools import chain, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from distresskit.llm.arrays import text_blocks

BLOCK_BYTES = 5 << 20
WORDS_AT_ONCE = 100
PIECES_KEPT, WORDS_KEPT = 600_000, 700_000  # remembered by a worker before it starts anew

_CUT = re.compile(r" (?=\S)")
_SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\pZ]{2}"
#: The word pattern of byte-level BPE tokenizers.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class _Runs:
    """A table of strings and the ids of each, kept in one array."""

    def __init__(self, build: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.build = build  # gives the ids of new strings and how many each has
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def numbers(self, keys: list[str]) -> np.ndarray:
        """The place of each string in the table; strings not seen before are added."""
        found = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            unknown = [keys[i] for i in missing.tolist()]
            new = list(dict.fromkeys(unknown))
            ids, lengths = self.build(new)
            self.known.update(zip(new, range(len(self.first) - 1, len(self.first) - 1 + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])
            found[missing] = np.fromiter(map(self.known.get, unknown), np.int64, len(unknown))
        return found

    def expand(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered strings in a row, and where each string ends."""
        first = self.first[numbers]
        length = self.first[numbers + 1] - first
        ends = np.cumsum(length)
        source = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
        source += np.repeat((first - ends + length).astype(np.int32), length)
        return self.ids[source], ends


class TextEncoder:
    """Encodes texts with one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.separator = self.tokenizer.token_to_id(self.letters[0xFF])  # no text has this byte, so it merges with nothing
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces, self.words = _Runs(self._encode_pieces), _Runs(self._encode_words)

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        together = "\n".join(pieces)
        words = _WORD.findall(together)
        if words.count("\n") == len(pieces) - 1 and not self._has_special(together):
            numbers = self.words.numbers(words)
            between = numbers == self.words.known["\n"] if len(pieces) > 1 else np.zeros(len(numbers), bool)
            counts = np.diff(np.flatnonzero(np.concatenate(([True], between, [True])))) - 1
            numbers = numbers[~between]
        else:  # white space or special tokens inside pieces
            each = [[p] if self._has_special(p) else _WORD.findall(p) for p in pieces]
            numbers, counts = self.words.numbers(list(chain.from_iterable(each))), np.array(list(map(len, each)))
        ids, ends = self.words.expand(numbers)
        return ids, np.diff(np.concatenate(([0], ends))[np.cumsum(counts)], prepend=0)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first : first + WORDS_AT_ONCE]
            if self._has_special("\0".join(some)):
                found = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in some]
                ids.append(np.array(list(chain.from_iterable(found)), np.int32))
                lengths.append(np.array(list(map(len, found))))
                continue
            together = b"\xff".join([word.encode() for word in some]).decode("latin-1").translate(self.letters)
            found = np.fromiter(map(attrgetter("id"), self.model.tokenize(together)), np.int32)
            between = found == self.separator
            ids.append(found[~between])
            lengths.append(np.diff(np.flatnonzero(np.concatenate(([True], between, [True])))) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    def _end(self, end_id: int) -> int:
        """The place of a document's last token, which is no text."""
        key = ("end", end_id)
        if key not in self.pieces.known:
            self.pieces.known[key] = len(self.pieces.first) - 1
            self.pieces.ids = np.append(self.pieces.ids, np.int32(end_id))
            self.pieces.first = np.append(self.pieces.first, self.pieces.first[-1] + 1)
        return self.pieces.known[key]

    def forget(self) -> None:
        """Drop all that was remembered of earlier texts."""
        self.pieces.clear()
        self.words.clear()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text begins, with the end."""
        for table, most in ((self.pieces, PIECES_KEPT), (self.words, WORDS_KEPT)):
            if len(table.known) > most:
                table.clear()
        if pc.any(pc.match_substring_regex(texts, _SPACE_RUN)).as_py():
            lines, last = pa.array([_CUT.split(x) for x in texts.to_pylist()], pa.list_(pa.string())), np.arange(len(texts))
        else:
            split = pc.split_pattern(texts, "\n")
            lines, last = pc.split_pattern(split.flatten(), " "), np.cumsum(pc.list_value_length(split).to_numpy()) - 1
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lines).to_numpy(), dtype=np.int64)))
        coded = lines.flatten().dictionary_encode()
        distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        heads, head = np.unique(code[bounds[:-1]], return_inverse=True)  # no space before the first piece of a line
        heads = self.pieces.numbers([distinct[i] for i in heads])[head]
        piece = self.pieces.numbers([" " + x for x in distinct])[code]
        piece[bounds[:-1]] = heads
        after = np.full(len(lines), self.pieces.numbers(["\n"])[0])
        after[last] = self._end(end_id)
        ids, ends = self.pieces.expand(np.insert(piece, bounds[1:], after))
        return ids, np.concatenate(([0], ends[(bounds[1:] + np.arange(len(lines)))[last]]))


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def releasing_encoder(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap a task that encodes texts, so that its worker forgets the pieces it has learnt when the task ends.

    Spark keeps workers for later tasks, which may do something else and need the room.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            if encoder.cache_info().currsize:
                encoder(path).forget()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run


def encoded_blocks(texts: pa.Array, path: str, end_id: int, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode a column block by block: (first row, ids, where each text begins and the end). Null counts as empty.

    Smaller blocks take less memory and a little more time.
    """
    for row, offsets, _ in text_blocks(texts, block_bytes):
        gc.disable()  # a block makes millions of strings and no cycles
        try:
            found = encoder(path).encode(texts.slice(row, len(offsets) - 1).cast(pa.string()).fill_null(""), end_id)
        finally:
            gc.enable()
        yield row, *found
