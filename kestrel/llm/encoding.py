"""Fast exact encoding of text columns with one tokenizer file of the ``tokenizers`` library.

Words repeat far more often than texts do, and neither kind of tokenizer here merges across white space, so
a Python worker encodes each distinct word once and puts texts together from the results, array-wise.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

from kestrel.llm.words import byte_set, cut_words, mix, repeat_ranges

#: Distinct words whose ids a worker keeps (about 30 bytes each); when full, it starts anew.
REMEMBERED_WORDS = 3_000_000

_LINE_SPACE = byte_set((0x20, 0x20), (0x0A, 0x0A))
_SPACE_RUN = re.compile(r"\s\s|\s\Z")
_loaded: dict[str, "TextEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to ids. Special-token strings in a text are ordinary text.

    Two kinds of tokenizer file are served: those that drop white space, and byte-level ones that join one
    space to the word after it. Texts in which white space runs together are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.line_end = self._whole("\n")
        self._forget()

    @classmethod
    def load(cls, path: str) -> "TextEncoder":
        """The encoder of ``path``, shared by all tasks of one Python worker."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one 32-bit array, ``end_id`` after each, and the offsets of the texts in it.

        ``data`` and ``offsets`` are the UTF-8 bytes and the text bounds of a column.
        """
        words = cut_words(data, offsets, _LINE_SPACE)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
        before = np.zeros(len(words.starts), np.uint8)  # what precedes each word: 0 nothing, 32 space, 10 line end
        if not self.drops_space:
            inner = words.starts > offsets[text_of]
            before[inner] = data[words.starts[inner] - 1]
        entries = self._entries(data, words, before)
        lengths = self.lengths[entries]
        irregular = self._irregular(data, offsets)
        lengths[np.isin(text_of, irregular)] = 0
        whole = {int(i): self._whole(bytes(data[offsets[i]:offsets[i + 1]]).decode("utf-8", "replace"))
                 for i in irregular}

        sizes = np.bincount(text_of, lengths, len(offsets) - 1).astype(np.int64) + 1
        for i, ids in whole.items():
            sizes[i] += len(ids)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.full(int(bounds[-1]), end_id, np.uint32)
        used = lengths > 0
        within = np.cumsum(lengths) - lengths
        regular_before = np.concatenate([[0], np.cumsum(lengths)])[words.offsets[:-1]]
        places = bounds[text_of] + within - regular_before[text_of]
        ids[repeat_ranges(places[used], lengths[used])] = \
            self.ids[repeat_ranges(self.places[entries[used]], lengths[used])]
        for i, own in whole.items():
            ids[bounds[i]:bounds[i] + len(own)] = own
        return ids, bounds

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted; order holds each key's entry
        self.order = np.zeros(0, np.int64)
        self.places = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _irregular(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts where white space follows white space or ends the text, so that words can't be cut out."""
        if self.drops_space or not len(data):
            return np.zeros(0, np.int64)
        spaces = np.flatnonzero(_LINE_SPACE[data])
        previous, second = data[spaces - 1], data[spaces - 2]
        # Wide spaces end in a byte after 0xC2, 0x80, 0x81 or 0x9A; the texts found are then looked at in full.
        suspect = (previous <= 0x20) | (previous >= 0x80) & np.isin(second, (0xC2, 0x80, 0x81, 0x9A))
        suspects = np.unique(np.searchsorted(offsets, spaces[suspect], "right") - 1)
        closing = offsets[1:][np.diff(offsets) > 0] - 1
        closing = np.searchsorted(offsets, closing[data[closing] <= 0x20], "right") - 1
        return np.array([i for i in np.union1d(suspects, closing)
                         if _SPACE_RUN.search(bytes(data[offsets[i]:offsets[i + 1]]).decode("utf-8", "replace"))],
                        np.int64)

    def _entries(self, data: np.ndarray, words, before: np.ndarray) -> np.ndarray:
        """The remembered entry of every word; words not met before are encoded first."""
        keys, first, inverse = np.unique(mix(words.hashes + before), return_index=True, return_inverse=True)
        found = self._find(keys)
        new = np.flatnonzero(found < 0)
        if len(new) and len(self.places) + len(new) > REMEMBERED_WORDS:
            self._forget()
            found, new = np.full(len(keys), -1), np.arange(len(keys))
        if len(new):
            own = first[new]
            self._learn(keys[new], [bytes(data[a:b]).decode("utf-8", "replace")
                                    for a, b in zip(words.starts[own], words.ends[own])], before[own])
            found = self._find(keys)
        return found[inverse]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def _learn(self, keys: np.ndarray, words: list[str], before: np.ndarray) -> None:
        """Encode new words, many in one text with line ends between where the tokenizer keeps those."""
        texts = [" " + word if space == 32 else word for word, space in zip(words, before)]
        if self.drops_space:
            parts = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            ids = np.fromiter(chain.from_iterable(parts), np.uint32, int(lengths.sum()))
        else:
            step = 200
            joined = ["\n".join(texts[i:i + step]) + "\n" for i in range(0, len(texts), step)]
            parts = [e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(parts), np.uint32)
            ends = np.flatnonzero(ids == self.line_end[0])
            if len(ends) != len(texts):  # a word holds white space of another kind
                own = [self._whole(text) for text in texts]
                ids = np.concatenate([x for part in own for x in (part, self.line_end)])
                ends = np.cumsum([len(part) + 1 for part in own]) - 1
            # Each word keeps the line end before it, if it has one: ids then read "\n word" as they stand.
            ids = np.concatenate([self.line_end, ids])
            begins = np.concatenate([[0], ends[:-1] + 1])
            leading = before == 10
            places, lengths = begins + ~leading, ends - begins + leading
        if self.drops_space:
            places = np.cumsum(lengths) - lengths
        base = len(self.places)
        self.places = np.concatenate([self.places, places + len(self.ids)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        keys = np.concatenate([self.keys, keys])
        order = np.concatenate([self.order, np.arange(base, len(self.places))])
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.order = keys[by_key], order[by_key]
