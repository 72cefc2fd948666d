"""Words and word shingles of whole texts as 64-bit hashes, computed per Arrow batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd constants of the splitmix64 generator.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    x = x + STEP
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """(code of each word, distinct words, offsets): text i has the codes [offsets[i], offsets[i + 1]).

    Words are separated by ASCII white space. Null texts have no words.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = lists.values.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    real = np.fromiter(map(bool, distinct), bool, len(distinct))[codes] if distinct else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(real)])
    return codes[real], distinct, before[lists.offsets.to_numpy()]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, in order, and each text's offsets."""
    codes, distinct, offsets = split_words(pc.utf8_lower(texts))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    return hashes[codes], offsets


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every run of ``size`` words; a shorter text is one shingle."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at, end = np.arange(len(words)), offsets[1:][text]
    whole = (at + size <= end) | (at == offsets[:-1][text])
    at, end, text = at[whole], end[whole], text[whole]
    out = np.minimum(end - at, size).astype(np.uint64)
    for i in range(size):
        inside = at + i < end
        out = np.where(inside, mix(out ^ words[np.where(inside, at + i, at)]), out)
    return out, text


def slices(texts: pa.Array, budget: int) -> Iterator[pa.Array]:
    """Cut a batch of texts into consecutive parts of about ``budget`` bytes, one text at least."""
    lengths: Iterable[int] = pc.binary_length(texts).fill_null(0).to_pylist()
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if i > start and held + n > budget:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(texts):
        yield texts.slice(start)
