"""Words and n-grams of a batch of texts as NumPy arrays, for use inside tasks.

Throughout this package a *word* is a longest run of letters, marks and digits in the case-folded
text, so case, punctuation and spacing never tell two texts apart. A null text has no words.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import sha2, substring, unhex

SPACE = ord(" ")

# Texts are worked on in portions whose arrays fit a processor's cache.
_MAX_TEXTS_PER_CHUNK = 4_096
_PORTION_CHARS = 200_000

# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 0x40000

# The odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_GROUP_INDEX_BITS = 28


def fingerprint(text: Column | str) -> Column:
    """16 bytes that stand for a text in joins and groups; null for a null text."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def decode_strings(texts: pa.Array) -> list[str]:
    """A batch's texts, with null as empty and with invalid UTF-8 replaced."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A batch's texts end to end, undecoded and with null as empty, and their `offsets`."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, limits, content = texts.buffers()
    bounds = np.frombuffer(limits, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_text_chunks(
    texts: pa.Array, portion_chars: int = _PORTION_CHARS
) -> Iterator[list[str]]:
    """A batch's `strings`, a few at a time. No text is cut."""
    portion, chars = [], 0
    for text in decode_strings(texts):
        if chars >= portion_chars or len(portion) == _MAX_TEXTS_PER_CHUNK:
            yield portion
            portion, chars = [], 0
        portion.append(text)
        chars += len(text)
    yield portion


class NormalizedTexts:
    """Texts reduced to their words, each followed by one space, in one array of code points.

    Text `i` is `chars[bounds[i]:bounds[i + 1]]`. `origins` has each character's place in the
    case-folded texts.
    """

    def __init__(self, texts: Sequence[str]):
        lowered = [text.casefold() + " " for text in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
        spaced = _build_word_char_table().take(points, mode="clip")
        in_word = spaced != SPACE
        self.origins = np.flatnonzero(in_word | np.roll(in_word, 1))
        self.chars = spaced.take(self.origins)
        self.bounds = np.searchsorted(
            self.origins, offsets([len(text) for text in lowered])
        )

    def text(self, start: int, end: int) -> str:
        return self.chars[start:end].tobytes().decode("utf-32-le")

    @cached_property
    def word_limits(self) -> np.ndarray:
        """Where each word starts in `chars`, and where the last one's space ends."""
        return np.append(0, np.flatnonzero(self.chars == SPACE) + 1)

    @cached_property
    def word_counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(np.searchsorted(self.word_limits, self.bounds))

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return mix64(np.add.reduceat(self._weighted_chars(), self.word_limits[:-1]))

    def stem_hashes(self, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every word and of its beginnings of these lengths, and the words' numbers."""
        sums = np.append(np.uint64(0), np.cumsum(self._weighted_chars()))
        starts = self.word_limits[:-1]
        ends = self.word_limits[1:]
        long_enough = [np.flatnonzero(ends - starts > length) for length in lengths]
        cuts = [starts[words] + length for words, length in zip(long_enough, lengths)]
        words = np.concatenate([np.arange(len(starts)), *long_enough])
        return mix64(sums[np.concatenate([ends, *cuts])] - sums[starts[words]]), words

    def _weighted_chars(self) -> np.ndarray:
        """Each character times a factor for its place in its word."""
        starts = self.word_limits[:-1]
        lengths = np.diff(self.word_limits)
        factors = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)) | 1
        return self.chars * factors.take(
            np.arange(len(self.chars)) - np.repeat(starts, lengths)
        )


@cache
def _build_word_char_table() -> np.ndarray:
    """For each code point itself, if it can be part of a word, and else a space."""
    in_word = [
        unicodedata.category(chr(point))[0] in "LMN" for point in range(_CODE_POINTS)
    ]
    return np.where(in_word, np.arange(_CODE_POINTS), SPACE).astype(np.uint32)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, and where the last one ends."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def sizes_to_group_indices(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """For each element of runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), np.asarray(sizes, dtype=np.int64))


def to_list_array(
    sizes: Sequence[int] | np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Values as one Arrow list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive unsigned values, of their type; its top bits are best."""
    factor = values.dtype.type(_GOLDEN >> (64 - 8 * values.itemsize))
    hashes = np.zeros(max(len(values) - width + 1, 0), values.dtype)
    for shift in range(width):
        hashes += values[shift : shift + len(hashes)]
        hashes *= factor
    return hashes


def count_terms(
    hashes: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (term, owner) pairs and their counts, by term. A term is a shortened hash."""
    low_bits = np.uint64((1 << _GROUP_INDEX_BITS) - 1)
    pairs, counts = np.unique(
        hashes & ~low_bits | owner.astype(np.uint64), return_counts=True
    )
    return (
        (pairs >> _GROUP_INDEX_BITS).astype(np.int64),
        (pairs & low_bits).astype(np.int64),
        counts,
    )


def find_sorted(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices of those values that an ascending array holds, and their places in it."""
    places = np.searchsorted(known, values)
    found = np.flatnonzero(places < len(known))
    found = found[known[places[found]] == values[found]]
    return found, places[found]


class BoundedCache(dict):
    """A method's results by argument, in bounded memory. A hit costs no Python call.

    The method's object is held weakly, so a worker frees both as soon as it drops the object.
    """

    _MAX_ENTRIES = 500_000
    _MAX_KEY_CHARS = 48

    def __init__(self, compute: Callable[[str], object]):
        self._compute = WeakMethod(compute)

    def __missing__(self, key: str) -> object:
        value = self._compute()(key)
        if len(key) <= self._MAX_KEY_CHARS:
            if len(self) >= self._MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value
