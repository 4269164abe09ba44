"""Detect exact and near-duplicate occurrences of benchmark items in a corpus.

One window per item size class starts at every word of a document. Windows and items are embedded
with CGK random walks and hashed by sampling positions of the embedding, using enough walks to reach
the target recall. Each window that shares an LSH key with an item is verified by computing the
exact edit distance.

Walks are expensive, so a prefilter skips windows that cannot match any item according to the q-gram
lemma. The prefilter has no false negatives and generates no candidates of its own.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    length,
    sort_array,
    struct,
)

from tidelog.llm.edit_distance import (
    find_closest_span,
    compute_lsh_keys,
    estimate_num_walks,
)
from tidelog.llm.executors import share
from tidelog.llm.rows import pack_rows, unpack_rows
from tidelog.llm.text import (
    SPACE,
    NormalizedTexts,
    fingerprint,
    hash_ngrams,
    iter_text_chunks,
    offsets,
    sizes_to_group_indices,
)
from tidelog.operators.joins import lookup_join
from tidelog.sources.scratch import materialize

# Items in a size class share a window width, and their lengths differ by less than this factor.
_SIZE_STEP = 1.25

# The embedding loses accuracy with length, so longer items are indexed as consecutive parts. If an
# item matches within the allowed edit rate, at least one of its parts does too.
_PART_CHARS = 400
_MIN_PART_CHARS = 30

# Many scripts from the Thai block onward have no spaces between words, so a window starts at every
# character.
_FIRST_UNSPACED_CODE_POINT = 0x0E00

_MAX_NGRAM_LENGTH = 12

# N-grams are counted per part unless the number of (position, part) pairs exceeds this limit.
# Above it, they are counted per size class, which prunes fewer windows.
_MAX_NGRAM_PAIRS = 8_000_000

# Walks take many small steps, so windows are batched to amortize the per-step overhead.
_PORTION_CHARS = 2_000_000
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold and target recall for the benchmark search.

    Documents and items are normalized to words separated by single spaces. A document span matches
    if it is within `edit_rate` edits per character of the whole item. Exact copies that start at a
    word boundary are always found, and `recall` is the fraction found among copies with the maximum
    allowed edits. An item too short to allow any edits must match as whole words. Every item with
    at least one word is searched for; raise `min_chars` to exclude short items.

    Each broadcast index covers at most `block_chars` characters of items, or a single longer item,
    at about 60 bytes per character. A larger benchmark requires one corpus scan per block.
    """

    edit_rate: float = 0.05
    recall: float = 0.99
    min_chars: int = 1
    block_chars: int = 2_000_000

    def __post_init__(self):
        if (
            not 0 <= self.edit_rate <= 0.25
            or not 0 < self.recall < 1
            or self.min_chars < 1
        ):
            raise ValueError(
                "need 0 <= edit_rate <= 0.25, 0 < recall < 1 and min_chars >= 1"
            )

    def edits(self, num_chars: int) -> int:
        return int(self.edit_rate * num_chars)


class _Part(NamedTuple):
    item: int
    offset: int
    chars: np.ndarray

    def size_class(self) -> int:
        return int(log(min(len(self.chars), _PART_CHARS), _SIZE_STEP))


class _SizeClass:
    """LSH tables for item parts of similar length."""

    def __init__(self, parts: list[_Part], config: MatchConfig):
        strings = [part.chars for part in parts]
        lengths = {len(string) for string in strings}
        self.gram = ngram_length = min(
            _MAX_NGRAM_LENGTH, *[n // (config.edits(n) + 1) for n in lengths]
        )
        self.items = np.array([part.item for part in parts])
        self.offsets = np.array([part.offset for part in parts])
        self.width = min(*lengths, _PART_CHARS)
        # An edit changes at most `ngram_length` n-grams, so a match has at least `intact` unchanged
        # n-grams within `reach` characters.
        self.intact = min(
            n - ngram_length + 1 - ngram_length * config.edits(n) for n in lengths
        )
        self.reach = max(n - ngram_length + config.edits(n) for n in lengths)
        ngrams = [np.unique(hash_ngrams(string, ngram_length)) for string in strings]
        hash_order = np.argsort(np.concatenate(ngrams))
        self._grams = np.concatenate(ngrams)[hash_order]
        self._gram_parts = sizes_to_group_indices([len(hashes) for hashes in ngrams])[
            hash_order
        ].astype(np.int32)

        self.walks = estimate_num_walks(
            strings, self.width, config.edit_rate, config.recall
        )
        keys = compute_lsh_keys(
            np.array([string[: self.width] for string in strings]), self.walks
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._parts = (order // keys[0].size).astype(np.int32)

    def may_match(
        self, starts: np.ndarray, ngrams: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return the window starts that are followed by enough n-grams from a single part.

        `ngrams` holds ascending positions and their hashes. It must include every occurrence of
        this size class's n-grams, and may include others.
        """
        positions, hashes = ngrams
        run_starts, run_ends = self._dense_runs(positions)
        in_run = _in_any_range(positions, run_starts, run_ends)
        positions = positions[in_run]
        hashes = hashes[in_run]
        bucket_starts = np.searchsorted(self._grams, hashes)
        sizes = np.searchsorted(self._grams, hashes, side="right") - bucket_starts
        if sizes.sum() <= _MAX_NGRAM_PAIRS:
            ngram_idx = sizes_to_group_indices(sizes)
            parts = self._gram_parts[
                bucket_starts[ngram_idx]
                + np.arange(len(ngram_idx))
                - offsets(sizes)[ngram_idx]
            ]
            part_positions = np.sort(
                parts.astype(np.int64) << 40 | positions[ngram_idx]
            )
            run_starts, run_ends = (
                bounds % (1 << 40) for bounds in self._dense_runs(part_positions)
            )
        return (
            starts[_in_any_range(starts, run_ends - self.reach, run_starts)]
            if len(run_starts)
            else starts[:0]
        )

    def _dense_runs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of each run of `intact` sorted positions spanning at most `reach`."""
        run_ends = positions[self.intact - 1 :]
        dense_idx = np.flatnonzero(run_ends - positions[: len(run_ends)] <= self.reach)
        return positions[dense_idx], run_ends[dense_idx]

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, part) index pairs that share an LSH key."""
        keys = compute_lsh_keys(windows, self.walks).reshape(len(windows), -1)
        bucket_starts = np.searchsorted(self._keys, keys)
        window_idx, table_idx = np.nonzero(
            self._keys.take(bucket_starts, mode="clip") == keys
        )
        bucket_starts = bucket_starts[window_idx, table_idx]
        sizes = (
            np.searchsorted(self._keys, keys[window_idx, table_idx], side="right")
            - bucket_starts
        )
        bucket_idx = sizes_to_group_indices(sizes)
        entries = (
            bucket_starts[bucket_idx]
            + np.arange(len(bucket_idx))
            - offsets(sizes)[bucket_idx]
        )
        pairs = np.unique(
            window_idx[bucket_idx] * len(self.items) + self._parts[entries]
        )
        return np.divmod(pairs, len(self.items))


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, texts: list[str], config: MatchConfig):
        self.matching = config
        normalized = [NormalizedTexts([text]) for text in texts]
        self.items = [item.text(0, -1) for item in normalized]
        parts = [
            part
            for i, item in enumerate(normalized)
            for part in self._parts(i, item.chars[:-1])
        ]
        parts.sort(key=lambda part: (len(part.chars), part.chars.tobytes()))
        self._slot_bits = min((32 * sum(map(len, self.items)) + 1).bit_length(), 24)
        self._classes_by_gram = np.zeros(1 << self._slot_bits, np.uint32)
        self.classes = []
        for class_idx, (_, class_parts) in enumerate(groupby(parts, _Part.size_class)):
            self.classes.append(_SizeClass(class_parts := list(class_parts), config))
            for part in class_parts:
                slots = self._slots(hash_ngrams(part.chars, self.classes[-1].gram))
                self._classes_by_gram[slots] |= 1 << class_idx

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, return the closest match per item as (item, distance, start, end)."""
        normalized = NormalizedTexts(texts)
        matches: list[list] = [[] for _ in texts]
        for (doc_idx, item_idx), starts in sorted(self._candidates(normalized).items()):
            if closest := self._verify(
                normalized, doc_idx, self.items[item_idx], sorted(starts)
            ):
                matches[doc_idx].append((item_idx, *closest))
        return [
            _to_original_spans(text, hits) if hits else []
            for text, hits in zip(texts, matches)
        ]

    def _parts(self, item_idx: int, chars: np.ndarray) -> list[_Part]:
        if len(chars) < self.matching.min_chars:
            return []
        splits = [0]
        target_len = len(chars) / ceil(len(chars) / _PART_CHARS)
        min_len = _MIN_PART_CHARS
        for start in _window_starts(chars):
            if (
                start >= len(splits) * target_len
                and splits[-1] + min_len <= start <= len(chars) - min_len
            ):
                splits.append(start)
        return [
            _Part(item_idx, start, chars[start:end])
            for start, end in pairwise([*splits, None])
        ]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (32 - self._slot_bits)

    def _possible_starts(
        self, chars: np.ndarray
    ) -> Iterator[tuple[_SizeClass, np.ndarray]]:
        """Yield each size class with the window starts that pass its n-gram prefilter."""
        all_starts = _window_starts(chars)
        for ngram_length, indexed_classes in groupby(
            enumerate(self.classes), lambda pair: pair[1].gram
        ):
            hashes = hash_ngrams(chars, ngram_length)
            class_masks = self._classes_by_gram.take(self._slots(hashes))
            hit_positions = np.flatnonzero(class_masks != 0)
            class_masks = class_masks[hit_positions]
            for class_idx, size_class in indexed_classes:
                positions = hit_positions[class_masks & (1 << class_idx) != 0]
                yield size_class, size_class.may_match(
                    all_starts, (positions, hashes[positions])
                )

    def _candidates(
        self, normalized: NormalizedTexts
    ) -> dict[tuple[int, int], list[int]]:
        """Map each (document, item) pair to the item start offsets implied by LSH collisions."""
        candidates = defaultdict(list)
        for size_class, window_starts in self._possible_starts(normalized.chars):
            for batch_start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
                starts = window_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                docs = np.searchsorted(normalized.bounds, starts, side="right") - 1
                positions = starts[:, None] + np.arange(size_class.width)
                in_text = positions < normalized.bounds[docs + 1, None]
                window_idx, part_idx = size_class.collisions(
                    normalized.chars.take(positions, mode="clip") * in_text
                )
                item_starts = (
                    starts[window_idx]
                    - size_class.offsets[part_idx]
                    - normalized.bounds[docs[window_idx]]
                )
                for doc_idx, item_idx, item_start in zip(
                    docs[window_idx], size_class.items[part_idx], item_starts
                ):
                    candidates[int(doc_idx), int(item_idx)].append(int(item_start))
        return candidates

    def _verify(
        self, normalized: NormalizedTexts, doc_idx: int, item: str, starts: list[int]
    ) -> tuple[int, int, int] | None:
        """Return the item's closest match near the candidate offsets, or the earliest on a tie."""
        max_edits = self.matching.edits(len(item))
        doc_start = normalized.bounds[doc_idx]
        doc_end = normalized.bounds[doc_idx + 1] - 1
        if not max_edits:
            valid_starts = (
                start
                for start in starts
                if 0 <= start <= doc_end - doc_start - len(item)
            )
            match_starts = (
                start
                for start in valid_starts
                if _is_exact_match_at(normalized, doc_start + start, item)
            )
            return next(((0, start, start + len(item)) for start in match_starts), None)
        margin = 2 * max_edits + min(len(item), _PART_CHARS) // 4
        regions: list[list[int]] = []
        for start in starts:
            if not regions or start - margin > regions[-1][1]:
                regions.append([max(start - margin, 0), 0])
            regions[-1][1] = start + len(item) + margin
        spans = []
        for start, end in regions:
            region = normalized.text(doc_start + start, min(doc_start + end, doc_end))
            if span := find_closest_span(item, region, max_edits):
                spans.append((span[0], start + span[1], start + span[2]))
        return min(spans, default=None)


def _is_exact_match_at(normalized: NormalizedTexts, start: int, item: str) -> bool:
    """Check whether the item occurs verbatim at `start` and ends at a word boundary."""
    end = start + len(item)
    last_char, next_char = normalized.chars[end - 1 : end + 1]
    at_word_boundary = (
        next_char == SPACE or max(last_char, next_char) >= _FIRST_UNSPACED_CODE_POINT
    )
    return at_word_boundary and normalized.text(start, end) == item


def _in_any_range(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the sorted positions within any inclusive range. Bounds may be unsorted."""
    deltas = np.zeros(len(positions) + 1, np.int32)
    np.add.at(deltas, np.searchsorted(positions, starts), 1)
    np.add.at(deltas, np.searchsorted(positions, ends, side="right"), -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _window_starts(chars: np.ndarray) -> np.ndarray:
    is_unspaced = chars >= _FIRST_UNSPACED_CODE_POINT
    after_boundary = np.append(True, (chars == SPACE) | is_unspaced)[: len(chars)]
    return np.flatnonzero(after_boundary | is_unspaced)


def _to_original_spans(text: str, matches: list[tuple]) -> list[tuple]:
    """Map match spans from the normalized text back to offsets in the original text."""
    source_offsets = NormalizedTexts([text]).origins
    if len(text.casefold()) != len(text):
        source_offsets = sizes_to_group_indices(
            [len(char.casefold()) for char in text + " "]
        )[source_offsets]
    return [
        (*rest, source_offsets[start], source_offsets[end - 1] + 1)
        for *rest, start, end in matches
    ]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its key, a `contaminated` flag and its `matches`.

    `benchmark` must have `item_id` and `text` columns. Each match contains the `item_id`, the exact
    edit `distance` and the zero-based character span from `start` to `end` (exclusive). Only the
    closest match per item is reported, or the earliest on a tie. Texts and items are never
    truncated; null and empty ones match nothing. Items are deduplicated, and items with a null id
    are matched normally.

    Matching depends only on the text, so duplicate rows and null keys are preserved and other
    columns are ignored. Empty input produces empty output, and an empty benchmark flags nothing.
    """
    match = struct("item_id", "distance", "start", "end")
    matches = _matches(docs, benchmark, config, text_col)
    grouped_matches = matches.groupBy("fingerprint").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    rows = docs.select(
        col(key_col).alias("id"), fingerprint(text_col).alias("fingerprint")
    )
    return lookup_join(rows, grouped_matches, ["fingerprint"]).select(
        col("id").alias(key_col),
        isnotnull("matches").alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_benchmark_items` would flag and return the rest unchanged."""
    contaminated = (
        _matches(docs, benchmark, config, text_col).select("fingerprint").distinct()
    )
    rows = pack_rows(docs, fingerprint=fingerprint(text_col))
    return unpack_rows(
        lookup_join(rows, materialize(contaminated), ["fingerprint"], "left_anti")
    )


def _matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, text_col: str
) -> DataFrame:
    """Return one row per match, with the `fingerprint` of the document's text."""
    texts = docs.select(col(text_col).alias("text"))
    items = benchmark.filter(length("text") > 0)
    items = items.select("item_id", "text", fingerprint("text").alias("item"))
    blocks = _blocks(
        items.select("item", "text").distinct().orderBy("item"), config.block_chars
    )
    matches = reduce(
        DataFrame.union,
        (_search_benchmark_block(texts, block, config) for block in blocks),
    )
    return lookup_join(
        materialize(matches), items.select("item", "item_id"), ["item"], "inner"
    )


def _blocks(items: DataFrame, block_chars: int) -> Iterator[dict[bytes, str]]:
    """Yield one or more {fingerprint: text} blocks, collecting one partition at a time."""
    block, num_chars = {}, 0
    for item_fingerprint, text in items.toLocalIterator():
        if block and num_chars + len(text) > block_chars:
            yield block
            block, num_chars = {}, 0
        block[bytes(item_fingerprint)] = text
        num_chars += len(text)
    yield block


def _search_benchmark_block(
    texts: DataFrame, block: dict[bytes, str], config: MatchConfig
) -> DataFrame:
    shared_index = share(
        texts.sparkSession, ([*block], BenchmarkIndex([*block.values()], config))
    )
    int_fields = [(name, pa.int32()) for name in ("distance", "start", "end")]
    result_type = pa.list_(pa.struct([("item", pa.binary()), *int_fields]))

    @arrow_udf("array<struct<item: binary, distance: int, start: int, end: int>>")
    def search(batch: pa.Array) -> pa.Array:
        item_fingerprints, index = shared_index.value
        results = [
            [(item_fingerprints[item_idx], *rest) for item_idx, *rest in matches]
            for chunk in iter_text_chunks(batch, _PORTION_CHARS)
            for matches in index.search(chunk)
        ]
        return pa.array(results, result_type)

    matched = texts.select("text", inline(search("text")))
    return matched.withColumn("fingerprint", fingerprint("text")).drop("text")
