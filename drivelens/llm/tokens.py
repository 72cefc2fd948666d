"""Token ids of whole texts, each distinct word encoded once per batch and remembered."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from drivelens.llm.words import slices, split_words

#: Bytes of text encoded at once, and words after which a Python worker forgets half of them.
SLICE_BYTES, KNOWN_WORDS = 4_000_000, 500_000

#: Stands after each word when many are encoded in one text.
MARK = "|"

#: A letter or digit, the punctuation that ends its word, and what follows. Apart, there are fewer different words to encode.
CLOSED = r"([\p{L}\p{N}])([.,;:!?$%&#*)]+)(\s|$)"


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file, by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and treats each word by itself.

    The ids of all remembered words lie one after another in ``ids``; ``known`` tells a
    word's place among them, ``sizes`` how many ids it has and ``used`` when it was last met.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs as many tasks as there are cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        normalizer = json.loads(definition).get("normalizer") or {}
        # Where case doesn't matter, words in either case are one word to remember. Only ASCII letters never depend on what surrounds them.
        self.any_case = any(step["type"] == "Lowercase" for step in normalizer.get("normalizers", [normalizer]) if step)
        self.added = [token["content"].lower() for token in json.loads(definition).get("added_tokens", [])]  # in these, case matters
        self.known: dict[str, int] = {}
        self.ids, self.sizes, self.used, self.turn = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        apart, together, mark = self._encode(["one", ",", "Two", "!?$"]), self._encode(["one, \n Two!?$ "]), self._encode([MARK])[0]
        if list(chain(*apart)) != together[0] or len(mark) != 1:
            raise ValueError("the tokenizer doesn't encode words independently of the white space around them")
        self.mark = mark[0]

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoded many in one text with a mark after each."""
        parts = [words[low:low + 500] for low in range(0, len(words), 500)]
        ids, sizes = [self.ids], [self.sizes]
        for part, joined in zip(parts, self._encode([f" {MARK} ".join([*part, ""]) for part in parts])):
            found = np.array(joined, np.uint32)
            marks = np.flatnonzero(found == self.mark)
            if len(marks) == len(part):
                ids.append(found[found != self.mark])
                sizes.append(np.diff(marks, prepend=-1) - 1)
            else:  # a word holds the mark itself
                each = self._encode(part)
                ids.append(np.array([*chain(*each)], np.uint32))
                sizes.append(np.array([*map(len, each)], np.int64))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.used = np.append(self.used, np.zeros(len(words), np.int64))

    def _forget(self) -> None:
        """Forget the half of the words that was met longest ago."""
        keep = self.used > np.median(self.used)
        self.known = {word: place for place, word in enumerate(compress(self.known, keep))}
        self.ids, self.sizes, self.used = self.ids[np.repeat(keep, self.sizes)], self.sizes[keep], self.used[keep]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has the ids [offsets[i], offsets[i + 1]), the last of which is ``end``."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        if self.any_case:
            folded = pc.ascii_lower(texts)
            texts = texts if any(pc.any(pc.match_substring(folded, token)).as_py() for token in self.added) else folded
        codes, distinct, offsets = split_words(pc.replace_substring_regex(texts, CLOSED, r"\1 \2\3"))
        self._learn([w for w in distinct if w not in self.known])
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.turn += 1
        self.used[places] = self.turn
        each = self.sizes[places][codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        shift = (np.cumsum(self.sizes) - self.sizes)[places][codes] - ends[:-1]
        ids = self.ids[np.repeat(shift, each) + np.arange(ends[-1])]
        stops = ends[offsets[1:]]
        return np.insert(ids, stops, end), np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per definition and Python worker, so that tasks share the remembered words."""
    return WordTokenizer(definition)


def token_groups(batches: Iterator[pa.RecordBatch], definition: str, end: int,
                 group_tokens: int) -> Iterator[tuple[list[pa.Array], list[np.ndarray]]]:
    """Encode the batches (id, text) and gather consecutive documents to groups of about ``group_tokens``."""
    names, documents, held = [], [], 0
    for batch in batches:
        done = 0
        for texts in slices(batch.column(1), SLICE_BYTES):
            ids, offsets = word_tokenizer(definition).encode(texts, end)
            names.append(batch.column(0).slice(done, len(texts)))
            documents += np.split(ids, offsets[1:-1])
            done, held = done + len(texts), held + len(ids)
            if held >= group_tokens:
                yield names, documents
                names, documents, held = [], [], 0
    if documents:
        yield names, documents
