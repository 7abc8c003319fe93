"""Token ids of whole texts, for word tokenizers, with every distinct word encoded once.

Splitting and encoding text is slow next to looking words up.  For tokenizers
that drop white space, ignore case and never merge letters, digits and marks
with each other, a text's ids are those of its runs of letters, digits and
marks.  Runs are found and hashed for many texts at once; only new ones are
encoded.  Texts for which this may not hold go to the tokenizer whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from quoteflow.llm import tokens
from quoteflow.llm.repeats import gather

CACHED_WORDS = 1_000_000  # runs remembered per worker before it starts afresh

_SPACE, _LETTER, _DIGIT, _MARK = range(4)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _MARK, np.uint8)
    for kind, ranges in ((_SPACE, ((9, 13), (32, 32))), (_DIGIT, ((48, 57),)),
                         (_LETTER, ((65, 90), (97, 122), (128, 255)))):
        for low, high in ranges:
            kinds[low:high + 1] = kind
    return kinds


_KINDS = _byte_kinds()
_LATIN_LEAD = 0xC3  # first byte of the letters from U+00C0 to U+00FF
# Lower case of ASCII letters, and of the second byte of Latin letters.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[0x80:0x9F] += 32


def _plain(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows made of ASCII (no apostrophe, no ``<|``) and Latin letters only."""
    after = np.zeros(len(data), np.uint8)
    after[1:] = data[:-1]
    odd = data == 0x27
    odd |= (data == 0x7C) & (after == 0x3C)
    wide = data >= 0x80
    odd |= wide & (data != _LATIN_LEAD) & ((after != _LATIN_LEAD) | (data == 0x97) | (data == 0xB7))
    counts = np.concatenate([[0], np.cumsum(odd)])[offsets]
    return counts[1:] == counts[:-1]


class WordTokenizer:
    """Encodes slices of texts with the tokenizer stored in ``path``."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        if self._encode("Ab,  c12\nÉ.") != [i for x in ("ab", ",", "c", "12", "é", ".") for i in self._encode(x)]:
            raise ValueError(f"{path} does not encode words apart from each other")
        spell = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0x100)) if c != 0xF7]
        self._spelling = str.maketrans({c: spell(c)[0][0] for c in letters})
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted hashes of the known runs
        self._entry = np.zeros(0, np.int64)  # and where each one's ids are listed
        self._count = 0
        self._ids = np.zeros(1 << 16, np.uint32)
        self._at = np.zeros(1 << 16, np.int64)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, run: bytes) -> int:
        text = run.decode()
        ids = ([t.id for t in self._tokenizer.model.tokenize(text if text.isascii() else text.translate(self._spelling))]
               if text.isalpha() else self._encode(text))
        entry = self._count
        if entry + 2 > len(self._at):
            self._at = np.concatenate([self._at, np.zeros_like(self._at)])
        begin = self._at[entry]
        while begin + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[begin:begin + len(ids)] = ids
        self._at[entry + 1] = begin + len(ids)
        self._count += 1
        return entry

    def _entries(self, values, data, starts, ends) -> np.ndarray:
        """Where the ids of each run are; ``values`` are their sorted, distinct hashes."""
        at = np.searchsorted(self._known, values)
        new = np.ones(len(values), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != values[inside]
        out = np.empty(len(values), np.int64)
        out[~new] = self._entry[at[~new]]
        if new.any():
            out[new] = [self._learn(data[a:b].tobytes()) for a, b in zip(starts[new], ends[new])]
            self._known = np.insert(self._known, at[new], values[new])
            self._entry = np.insert(self._entry, at[new], out[new])
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and the number of ids of each row."""
        plain = _plain(data, offsets)
        if plain.all():
            return self._encode_plain(data, offsets)
        lengths = np.diff(offsets)
        ids, counts = self._encode_plain(np.where(np.repeat(plain, lengths), data, np.uint8(0x20)), offsets)
        at, parts, done = np.concatenate([[0], np.cumsum(counts)]), [], 0
        for i in np.flatnonzero(~plain):
            own = np.array(self._encode(data[offsets[i]:offsets[i + 1]].tobytes().decode()), np.uint32)
            parts += [ids[done:at[i]], own]
            done, counts[i] = at[i], len(own)
        return np.concatenate([*parts, ids[done:]]), counts

    def _encode_plain(self, data, offsets):
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if self._count > CACHED_WORDS:
            self._forget()
        kinds = _KINDS[data]
        new = np.ones(len(data), bool)
        new[1:] = kinds[1:] != kinds[:-1]
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        lower = _LOWER[data]
        word = kinds[starts] != _SPACE
        starts, ends = starts[word], ends[word]
        values = tokens.Runs(tokens.BYTE_VALUES[lower]).between(starts, ends)
        order = np.argsort(values)
        new = np.ones(len(values), bool)
        new[1:] = values[order[1:]] != values[order[:-1]]
        which = np.empty(len(values), np.int64)
        which[order] = np.cumsum(new) - 1
        entries = self._entries(values[order[new]], lower, starts[order[new]], ends[order[new]])
        begins = self._at[entries][which]
        lengths = self._at[entries + 1][which] - begins
        counts = np.concatenate([[0], np.cumsum(lengths)])
        rows = counts[np.searchsorted(starts, offsets)]
        return gather(self._ids, begins, lengths), np.diff(rows)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, kept with its known words for the worker's later tasks."""
    return WordTokenizer(path)
