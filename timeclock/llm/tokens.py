"""Token ids of whole texts from a byte-level BPE tokenizer file.

The tokenizer cuts a text into words, signs and white space before it looks for
tokens, so a text's ids are those of such pieces in a row.  Pieces repeat far more
than texts do: each distinct one is encoded once per worker and then looked up.
Texts are only cut where the tokenizer is sure to cut as well; what lies between two
cuts may be more than one of its own pieces.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

#: Encoded pieces a worker keeps in each of two generations, and the longest one in bytes.
MAX_PIECES, MAX_BYTES = 200_000, 100

#: Pieces encoded in one call.
AT_ONCE = 20_000

SPACE, BREAK, WORD, SIGN, QUOTE, OTHER = range(6)

#: What every byte stands for.  OTHER is never cut from a sign or word beside it.
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = SIGN
KINDS[[b for b in range(128) if chr(b).isalnum()]] = WORD
KINDS[9:14], KINDS[32], KINDS[ord("'")] = BREAK, SPACE, QUOTE

#: First bytes of the two-byte letters of Latin and Cyrillic, and all their second bytes
#: but those of the multiplication and division signs.
FIRST, SECOND = np.zeros(256, bool), np.zeros(256, bool)
FIRST[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = SECOND[0x80:0xC0] = True
SECOND[[0x97, 0xB7]] = False

#: Whether a text is cut between two kinds.  A quote may belong to the letters after it.
CUTS = np.zeros((8, 8), bool)
CUTS[WORD:, [SPACE, BREAK]] = CUTS[WORD, [SIGN, QUOTE]] = CUTS[SIGN, WORD] = True
CUTS = CUTS.ravel()

#: White space beyond ASCII.
WIDE_SPACES = [re.compile(x) for x in (rb"\xc2[\x85\xa0]", rb"\xe1\x9a\x80", rb"\xe2\x80[\x80-\x8a\xa8\xa9\xaf]", rb"\xe2\x81\x9f", rb"\xe3\x80\x80")]

#: A piece that stays whole as a line of a longer text.
WORD_ALONE = re.compile(r" ?\S+").fullmatch

_encoders: dict[str, Encoder] = {}


def cut(data: bytes) -> np.ndarray:
    """Whether a piece starts at each byte of UTF-8 text, and one more for its end."""
    values = np.frombuffer(data, np.uint8)
    kinds = KINDS[values]
    if not data.isascii():
        letters = np.flatnonzero(FIRST[values[:-1]] & SECOND[values[1:]])
        kinds[letters] = kinds[letters + 1] = WORD
        for space in WIDE_SPACES:
            for found in space.finditer(data):
                kinds[found.start() : found.end()] = BREAK
    starts = np.ones(len(data) + 1, bool)
    starts[1:-1] = CUTS[kinds[:-1] << 3 | kinds[1:]]
    # A single line break or tab between two words stands alone.
    lone = np.flatnonzero((kinds[1:-1] == BREAK) & (values[1:-1] < 128)) + 1
    starts[lone[(kinds[lone - 1] > BREAK) & (kinds[lone + 1] > BREAK)] + 1] = True
    return starts


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        # The tokenizer takes these out before it cuts a text.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = np.frombuffer(self._whole(["\n"])[0], "<u4")
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of many words, each with a space before it or none, encoded as lines of one text."""
        out = []
        for at in range(0, len(words), AT_ONCE):
            joined = self._whole(["\n".join(words[at : at + AT_ONCE])])[0]
            ends = (4 * np.flatnonzero(np.frombuffer(joined, "<u4") == self.line_end)).tolist()
            out += [joined[i:j] for i, j in zip([0, *(end + 4 for end in ends)], [*ends, len(joined)], strict=True)]
        return out

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces; those that were not used for long are forgotten."""
        if len(self.recent) > MAX_PIECES:
            self.recent, self.older = {}, self.recent
        found = list(map(self.recent.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.older.get(pieces[i])
        new = {i: pieces[i].decode() for i in missing if found[i] is None}
        words = [i for i, text in new.items() if WORD_ALONE(text)]
        others = list(new.keys() - words)
        for numbers, encode in ((words, self._words), (others, self._whole)):
            for i, ids in zip(numbers, encode([new[i] for i in numbers]), strict=True):
                found[i] = ids
        self.recent.update((pieces[i], found[i]) for i in missing if len(pieces[i]) <= MAX_BYTES)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, exactly as if it was encoded in one go."""
        apart = [i for i, text in enumerate(texts) if any(token in text for token in self.added)]
        whole = dict(zip(apart, self._whole([texts[i] for i in apart]), strict=True))
        parts = [b"" if i in whole else text.encode() for i, text in enumerate(texts)]
        data, ends = b"".join(parts), np.cumsum([0, *map(len, parts)])
        if data:
            starts = cut(data)
            starts[ends] = True
            places = np.flatnonzero(starts)
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
            _, offsets, joined = pieces.dictionary.buffers()
            bounds, joined = np.frombuffer(offsets, np.int64)[: len(pieces.dictionary) + 1].tolist(), joined.to_pybytes()
            distinct = [joined[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            ids = pa.array(self._pieces(distinct), pa.large_binary()).take(pieces.indices)
            _, offsets, joined = ids.buffers()
            bounds = np.frombuffer(offsets, np.int64)[np.searchsorted(places, ends)].tolist()
            view = memoryview(joined)
            parts = [bytes(view[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        return [whole.get(i, ids) for i, ids in enumerate(parts)]


def encoder(definition: str) -> Encoder:
    """The worker's encoder for this tokenizer file's content, kept between tasks."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def read_definition(path: str) -> str:
    """The content of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()
