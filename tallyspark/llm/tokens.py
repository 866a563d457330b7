"""Token ids of whole texts, encoding each distinct word once.

A sub-word tokenizer that splits at white space gives every word the same ids
wherever it stands. So texts are cut into words with array operations, repeated
words are folded by Arrow's dictionary encoding, and only words that a task has
not met yet go through the tokenizer.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END = 1
# Distinct words remembered in a worker before it starts afresh (about 120 MB).
REMEMBERED = 500_000

_BLANKS = b" \t\n\r\x0b\x0c"
_BLANK, _OTHER, _STOP, _ALNUM = range(4)
# Kind of each byte; a word also begins at a stop that follows a letter or digit.
_KINDS = bytes(_BLANK if c in _BLANKS else _STOP if c in b".," else _ALNUM if c < 128 and chr(c).isalnum() else _OTHER
               for c in range(256))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, which travels to the tasks; ``path`` defaults to a file in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """The encoder for a tokenizer file's content, built once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(content)


class Encoder:
    """Ids of texts by a byte-level tokenizer whose words never reach across white space, and which ignores case if ``lower``."""

    def __init__(self, content: str, lower: bool = True):
        self.tokenizer = Tokenizer.from_str(content)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() < 1 << 16 else "<u4")
        self.lower = lower
        # A word of small Latin letters needs neither normalising nor splitting, only its bytes' symbols.
        simple = json.loads(content)
        simple |= {"normalizer": None, "pre_tokenizer": simple["pre_tokenizer"]["pretokenizers"][-1]}
        self.simple = Tokenizer.from_str(json.dumps(simple))
        suffix = simple["model"].get("end_of_word_suffix") or "\0"
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Words of all texts as a dictionary array, and how many words precede the end of each text."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if offsets[-1] > offsets[0] else b""
        offsets = offsets - offsets[0]
        # Special tokens and combining marks are the cases in which lower-casing first could change the ids.
        if self.lower and not any(mark in data for mark in (b"<|", b"\xcc", b"\xcd")):
            data = data.lower()
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        solid = kinds != _BLANK
        start = np.ones(len(data), bool)
        start[1:] = ~solid[:-1] | (kinds[1:] == _STOP) & (kinds[:-1] == _ALNUM)
        start[offsets[:-1][offsets[:-1] < len(data)]] = True
        start &= solid
        starts = np.flatnonzero(start)
        upto = np.cumsum(solid, dtype=np.int32)
        ends = np.append(upto[starts] - 1, upto[-1:] if len(upto) else 0).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data.translate(None, _BLANKS))])
        return words.dictionary_encode(), np.searchsorted(starts, offsets[1:])

    @staticmethod
    def _is_plain(word: bytes) -> bool:
        """Whether a word is made of small Latin letters only, which neither normalising nor splitting changes."""
        if word.isascii():
            return word.isalpha() and word.islower()
        text = word.decode()
        return text.isalpha() and text.islower() and max(text) < "\u0180"

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words, packed."""
        if len(self.known) > REMEMBERED:
            self.known = {w: self.known[w] for w in words if w in self.known}       # common words come again
        plain, rest = [], []
        for word in itertools.filterfalse(self.known.__contains__, words):
            (plain if self._is_plain(word) else rest).append(word)
        # Many plain words share one result, which the ids that close a word divide.
        lots = [plain[at:at + 1000] for at in range(0, len(plain), 1000)]
        for lot, found in zip(lots, self.simple.encode_batch_fast([[w.decode() for w in lot] for lot in lots],
                                                                  is_pretokenized=True, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            ends = ((np.flatnonzero(self.closing[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(ends) != len(lot):       # the tokenizer doesn't mark the ends of words
                rest += lot
                continue
            self.known.update(zip(lot, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))))
        for word, found in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)):
            self.known[word] = array(self.dtype.char, found.ids).tobytes()
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and where each text ends. NULL is an empty text."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not len(texts):
            return np.zeros(0, self.dtype), np.zeros(0, np.int64)
        words, word_ends = self._words(texts)
        packed = self._ids(words.dictionary.to_pylist())
        # The end id is one more word, which follows each text.
        packed = pa.array([*packed, np.array([END], self.dtype).tobytes()], pa.binary())
        joined = packed.take(pa.array(np.insert(words.indices.to_numpy(), word_ends, len(packed) - 1)))
        offsets = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1).astype(np.int64) // self.dtype.itemsize
        return np.frombuffer(joined.buffers()[2], self.dtype, offsets[-1]), offsets[word_ends + np.arange(1, len(texts) + 1)]
