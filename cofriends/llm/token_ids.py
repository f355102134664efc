"""Whole texts to token ids with a tokenizer file, encoding each distinct word once.

The tokenizers used here never join characters across the end of a word and the
space or line feed after it. So a text's ids are those of its words in order. Words are coded
by Arrow's dictionary, new ones go through the tokenizer together, and a bounded
cache keeps the ids of those seen before.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that a cut before a space or a line feed could part wrongly.
_LONG_SPACE = re.compile(r"\s(?: |\s\s)")
#: About 250 MB in each Python process.
CACHED_WORDS = 1_200_000


class TokenIds:
    """Encodes texts to unsigned 32-bit ids; a null text has none.

    A special token that is written out in a text gets its own id, as the tokenizer gives it.

    ``drops_space`` says that the tokenizer ignores white space. ``separator`` is a
    character that is always a token of its own next to a space; words without it
    are encoded in one string, parted by it. ``cached_words`` bounds the cache: once
    full it stays as it is, and other words are encoded anew in each call.
    """

    def __init__(self, tokenizer_file: str, drops_space: bool = False, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.markers = "|".join(map(re.escape, special))
        self.drops_space, self.cached_words = drops_space, cached_words
        self.separator = " 0 " if drops_space else "\r"
        self.separator_id = self.whole(self.separator)[0]
        self.cache: dict[str, bytes] = {}

    def whole(self, text: str) -> np.ndarray:
        """The ids of one text, encoded in one piece."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _words(self, words: list[str], joined: int = 2000) -> list[bytes]:
        """The ids of words of which none holds the separator, each as bytes."""
        out: list[bytes] = []
        for i in range(0, len(words), joined):
            part = words[i : i + joined]
            ids = self.whole(self.separator.join(part) + self.separator)
            cuts = (np.flatnonzero(ids == self.separator_id) * 4).tolist()
            data, begin = ids.tobytes(), 0
            for end in cuts:
                out.append(data[begin:end])
                begin = end + 4
        return out

    def _distinct(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, from the cache where it has them."""
        known = self.cache
        new = [w for w in words if w not in known]
        mark = self.separator.strip(" ")
        plain = [w for w in new if mark not in w and not w[-1:].isspace()]
        found = dict(zip(plain, self._words(plain), strict=True)) if plain else {}
        found.update((w, self.whole(w).tobytes()) for w in new if w not in found)
        if len(known) < self.cached_words:
            known.update(islice(found.items(), self.cached_words - len(known)))
        return [known[w] if w in known else found[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one more entry than texts)."""
        texts = pc.fill_null(texts, "")
        marked = pc.match_substring_regex(texts, self.markers).to_pylist() if self.markers else [False] * len(texts)
        whole = {} if self.drops_space and not any(marked) else {
            i: self.whole(t) for i, t in enumerate(texts.to_pylist()) if marked[i] or not self.drops_space and _LONG_SPACE.search(t)
        }
        if whole:
            texts = pc.if_else(pa.array([i in whole for i in range(len(texts))]), "", texts)
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " " if self.drops_space else " \n"), " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        words, offsets = lists.values, offsets - offsets[0]
        if not self.drops_space:
            follows = np.ones(len(words), bool)
            follows[offsets[:-1][np.diff(offsets) > 0]] = False
            spaced = pc.and_not(pa.array(follows), pc.starts_with(words, "\n"))
            words = pc.binary_join_element_wise(pc.if_else(spaced, " ", ""), words, "")
        coded = words.dictionary_encode()
        table = self._distinct(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        at = coded.indices.to_numpy()
        own, before = sizes[at], np.zeros(len(at) + 1, np.int64)
        np.cumsum(own, out=before[1:])
        ids = np.frombuffer(b"".join(table), np.uint32)[np.repeat(starts[at] - before[:-1], own) + np.arange(before[-1])]
        begins = before[offsets]
        if whole:
            parts = [whole.get(i, ids[begins[i] : begins[i + 1]]) for i in range(len(texts))]
            return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        return ids, begins


@lru_cache(maxsize=2)
def shared_token_ids(tokenizer_file: str, drops_space: bool = False, cached_words: int = CACHED_WORDS) -> TokenIds:
    """One encoder for each Python process, so its cache serves all tasks that run there."""
    return TokenIds(tokenizer_file, drops_space, cached_words)
