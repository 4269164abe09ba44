"""Locality-sensitive document fingerprints for near-duplicate detection by edit distance.

Texts are embedded with CGK random walks that share the same random bits. At each step, a walk emits
the current character and advances if the bit for that step and character is set. Walks over two
texts resynchronize soon after an edit, so edit distance maps to Hamming distance between outputs
(Chakraborty, Goldenberg and Koucký, 2016; Zhang and Zhang, "EmbedJoin", 2017).

A fingerprint holds one hex digit (four bits) per sampled step of each walk. Steps are chosen by
reservoir sampling, so they are uniform over a walk of any length but mostly the same for walks of
similar length. This makes any two fingerprints comparable. Texts that match on a whole LSH *band*
of digits are candidate pairs, which are then verified by computing their exact edit distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    col,
    concat,
    conv,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tidelog.llm import duplicates
from tidelog.llm.executors import prepare_executors
from tidelog.llm.rows import pack_rows, quote_column_name, unpack_rows
from tidelog.llm.text import (
    fingerprint,
    iter_text_chunks,
    mix64,
    offsets,
    sizes_to_group_indices,
    decode_strings,
)
from tidelog.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from tidelog.sources.scratch import materialize

WALKS = 8
SAMPLES_PER_WALK = 24
DIGITS = WALKS * SAMPLES_PER_WALK
BAND_DIGITS = 12

# Characters are hashed into classes that share a periodic sequence of advance bits. This lets a
# single lookup table give the number of steps needed to consume `_STRIDE` characters.
NUM_CHAR_CLASSES = 8
ADVANCE_PERIOD = 1 << 10
_STRIDE = 3

# Upper bound on walk length. The longest string Spark supports takes about half as many steps.
_MAX_STEPS = 1 << 33

# Characters per chunk. Walks are vectorized across texts, which is only efficient for many texts.
_PORTION_CHARS = 6_000_000

# Number of hex digits compared at once as a single integer.
_DIGIT_BATCH_SIZE = 12

# Limits on the average number of texts and characters per candidate block.
_BLOCK_TEXTS = 256
_BLOCK_CHARS = 4_000_000


@dataclass(frozen=True)
class EditThreshold:
    """Match threshold: `edit_rate` edits per character of the longer text, capped at `max_edits`.

    An edit inserts, deletes or replaces one code point. Walks diverge quadratically with the number
    of scattered edits, so thresholds above the defaults have lower recall.
    """

    max_edits: int = 10
    edit_rate: float = 0.005

    def __post_init__(self):
        if self.max_edits < 0 or not 0 <= self.edit_rate <= 1:
            raise ValueError("need max_edits >= 0 and 0 <= edit_rate <= 1")

    def edits_between(self, left: str, right: str) -> int | None:
        """Return the edit distance between two texts, or None if it exceeds the threshold."""
        relative_limit = int(self.edit_rate * max(len(left), len(right)))
        return bounded_edit_distance(left, right, min(self.max_edits, relative_limit))


def _deterministic_random(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers, reproducible across machines and NumPy versions."""
    counter = np.arange(np.prod(shape), dtype=np.uint64) + np.uint64(seed << 40)
    return mix64(mix64(counter)).reshape(shape)


def advance_bits() -> np.ndarray:
    """Return whether a walk advances, indexed by (walk, character class, step)."""
    return _deterministic_random(1, WALKS, NUM_CHAR_CLASSES, ADVANCE_PERIOD) >> 63 == 1


def char_classes(code_points: np.ndarray) -> np.ndarray:
    """Map code points to character classes. Consecutive code points never share a class."""
    return code_points.astype(np.uint8) & (NUM_CHAR_CLASSES - 1)


@cache
def _step_counts(chars: int) -> np.ndarray:
    """Return the steps to consume `chars` characters, by (walk, class sequence, start step)."""
    if chars == 1:
        steps = np.arange(2 * ADVANCE_PERIOD)
        advance_steps = np.where(np.tile(advance_bits(), 2), steps, 2 * ADVANCE_PERIOD)
        next_advance = np.minimum.accumulate(advance_steps[..., ::-1], axis=2)[
            ..., ::-1
        ]
        return (next_advance - steps + 1)[..., :ADVANCE_PERIOD].astype(np.uint8)
    prefix_counts = _step_counts(chars - 1)[:, :, None]
    start_steps = (np.arange(ADVANCE_PERIOD) + prefix_counts) % ADVANCE_PERIOD
    last_char_counts = np.take_along_axis(_step_counts(1)[:, None], start_steps, axis=3)
    return (prefix_counts + last_char_counts).reshape(WALKS, -1, ADVANCE_PERIOD)


@cache
def _reservoir_replacement_steps() -> np.ndarray:
    """Return, for each digit, the ascending steps at which its size-1 reservoir is replaced."""
    uniform = ((_deterministic_random(2, 64, DIGITS) >> 11) + 1) / (1 << 53)
    steps = [np.zeros(DIGITS)]
    for draws in uniform:
        steps.append(np.minimum(np.floor((steps[-1] + 1) / draws), _MAX_STEPS))
    return np.array(steps, np.int64).T.copy()


def sampled_steps(walk_lengths: np.ndarray) -> np.ndarray:
    """Return the sampled step for each (digit, text), given lengths indexed by (walk, text)."""
    lengths = np.repeat(np.maximum(walk_lengths, 1), SAMPLES_PER_WALK, axis=0)
    return np.array(
        [
            steps[np.searchsorted(steps, n) - 1]
            for steps, n in zip(_reservoir_replacement_steps(), lengths)
        ]
    )


def sample_digits(steps: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Hash each sampled step and its emitted code point to four bits, indexed by (digit, text)."""
    packed = steps.astype(np.uint64) << 21 | code_points
    return (mix64(packed + _deterministic_random(3, DIGITS, 1)) >> 60).astype(np.uint8)


class _Walks:
    """Random walks over non-empty texts, which must be sorted by descending length.

    Walks are vectorized across texts and consume one stride of characters at a time. Only the end
    step of each stride is stored: stride `i` of text `t` is in row `_rows[i] + t` of `_left_at`.
    """

    def __init__(self, texts: list[str]):
        self._lengths = np.array([len(text) for text in texts])
        self._strides = -(-self._lengths // _STRIDE)
        self._firsts = offsets(self._strides)
        self._rows = offsets(
            np.searchsorted(-self._strides, -np.arange(self._strides[0]))
        )
        padded = "".join(text + " " * (-len(text) % _STRIDE) for text in texts)
        self._points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
            -1, _STRIDE
        )
        self._left_at = self._walk()

    def _walk(self) -> np.ndarray:
        stride_codes, table_offsets = np.zeros((2, len(self._points)), np.uint32)
        for classes in char_classes(self._points).T:
            stride_codes = stride_codes * NUM_CHAR_CLASSES + classes
        for text_idx, (start, end) in enumerate(pairwise(self._firsts)):
            table_offsets[self._rows[: end - start] + text_idx] = (
                stride_codes[start:end] * ADVANCE_PERIOD
            )

        # Each entry starts as a lookup table offset and is overwritten in place with the end step.
        step_counts = _step_counts(_STRIDE)
        entries = np.empty((len(stride_codes), WALKS), np.uint32)
        for walk in range(WALKS):
            entries[:, walk] = table_offsets + walk * step_counts[0].size
        flat_entries = entries.ravel()
        period_mask = np.array(ADVANCE_PERIOD - 1, np.uint32)
        step = np.zeros(WALKS * len(self._lengths), np.uint32)
        for start, end in pairwise((WALKS * self._rows).data):
            row = flat_entries[start:end]
            step = step[: end - start]
            step = np.add(step, step_counts.take(row + (step & period_mask)), row)
        return entries

    def digits(self) -> np.ndarray:
        """Return one row of digits per text. A step emits the first character not yet consumed."""
        text_indices = np.arange(len(self._lengths))
        end_steps = self._leaving(np.arange(WALKS)[:, None], self._strides - 1)
        steps = sampled_steps(
            end_steps[(self._lengths - 1) % _STRIDE, :, text_indices].T
        )

        walks = sizes_to_group_indices([SAMPLES_PER_WALK] * WALKS)[:, None]
        stride_indices = np.zeros_like(steps)
        for power in reversed(range(int(self._strides[0]).bit_length())):
            active = slice(np.count_nonzero(self._strides >> power))
            probe = np.minimum(
                stride_indices[:, active] + (1 << power), self._strides[active]
            )
            reached = self._arrival(walks, probe) <= steps[:, active]
            np.copyto(stride_indices[:, active], probe, where=reached)
        char_offsets = (self._leaving(walks, stride_indices) <= steps).sum(axis=0)
        return sample_digits(
            steps, self._points[self._firsts[:-1] + stride_indices, char_offsets]
        ).T

    def _arrival(self, walks: np.ndarray, stride: np.ndarray) -> np.ndarray:
        """Return each walk's start step at the given stride of the first `stride.shape[-1]` texts."""
        rows = self._rows[np.maximum(stride - 1, 0)] + np.arange(stride.shape[-1])
        return self._left_at.take(rows * WALKS + walks) * (stride > 0)

    def _leaving(self, walks: np.ndarray, stride: np.ndarray) -> np.ndarray:
        """Return each walk's end step for every character in the given stride of each text."""
        classes = char_classes(self._points[self._firsts[:-1] + stride])
        steps = [self._arrival(walks, stride)]
        for pos in range(_STRIDE):
            step_count = _step_counts(1)[
                walks, classes[..., pos], steps[-1] % ADVANCE_PERIOD
            ]
            steps.append(steps[-1] + step_count)
        return np.array(steps[1:], np.int64)


def compute_fingerprint_digits(texts: Sequence[str]) -> np.ndarray:
    """Return one row of digits per text. Duplicates are computed once; empty texts get zeros."""
    distinct_texts = sorted(set(texts) - {""}, key=len, reverse=True)
    chunk_ids = offsets([len(text) for text in distinct_texts])[:-1] // _PORTION_CHARS
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(distinct_texts)]
    chunk_digits = [
        _Walks(distinct_texts[start:end]).digits()
        for start, end in pairwise(boundaries)
    ]
    index_by_text = {text: idx for idx, text in enumerate(["", *distinct_texts])}
    return np.vstack([np.zeros(DIGITS, np.uint8), *chunk_digits])[
        [index_by_text[text] for text in texts]
    ]


def _to_hex(digits: np.ndarray) -> pa.Array:
    packed_bytes = digits[:, ::2] << 4 | digits[:, 1::2]
    return pa.array([row.tobytes().hex() for row in packed_bytes], pa.string())


def _has_matching_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left == right)
        .reshape(-1, DIGITS // BAND_DIGITS, BAND_DIGITS)
        .all(axis=2)
        .any(axis=1)
    )


def bounded_edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the edit distance between two texts, or None if it exceeds `max_edits`.

    For each successive edit count, tracks the furthest reachable position on each diagonal of the
    edit distance matrix (Ukkonen, "Algorithms for Approximate String Matching", 1985).
    """
    target_diagonal = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        remaining, previous, furthest = max_edits - edits, furthest, {}
        for diagonal in range(
            max(-edits, target_diagonal - remaining),
            min(edits, target_diagonal + remaining) + 1,
        ):
            transitions = ((diagonal - 1, 0), (diagonal, 1), (diagonal + 1, 1))
            pos = max(
                previous[source] + advance
                for source, advance in transitions
                if source in previous
            )
            pos = min(pos, len(left), len(right) - diagonal)
            furthest[diagonal] = pos + _common_prefix_length(
                left, pos, right, pos + diagonal
            )
        if furthest.get(target_diagonal) == len(left):
            return edits
    return None


def _common_prefix_length(
    left: str, left_start: int, right: str, right_start: int
) -> int:
    """Return the common prefix length from the given offsets, using exponential search."""
    max_length = min(len(left) - left_start, len(right) - right_start)
    length = 0
    stride = 1
    while (
        min(left_start, right_start) >= 0
        and (stride := min(stride, max_length - length)) > 0
    ):
        if left.startswith(
            right[right_start + length : right_start + length + stride],
            left_start + length,
        ):
            length, stride = length + stride, 2 * stride
        else:
            stride //= 2
    return length


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of walk steps that emit the same character.

    The score is corrected for chance digit matches, so it is 1 for identical texts and near 0 for
    unrelated ones. Returns null if either fingerprint is null.
    """
    low_bit_mask = int("1" * _DIGIT_BATCH_SIZE, 16)

    def add_mismatches(acc: Column, start: Column) -> Column:
        left_hex, right_hex = (
            substring(side, start, _DIGIT_BATCH_SIZE) for side in (left, right)
        )
        diff_bits = (
            conv(left_hex, 16, 10)
            .cast("long")
            .bitwiseXOR(conv(right_hex, 16, 10).cast("long"))
        )
        # Adding 7 to a digit's low three bits carries into its top bit unless they are all 0.
        carried = diff_bits.bitwiseAND(7 * low_bit_mask) + 7 * low_bit_mask
        return acc + bit_count(
            carried.bitwiseOR(diff_bits).bitwiseAND(8 * low_bit_mask)
        )

    mismatches = aggregate(
        lit(list(range(1, DIGITS, _DIGIT_BATCH_SIZE))), lit(0), add_mismatches
    )
    similarity = 1 - mismatches / (DIGITS * 15 / 16)
    return when(isnotnull(left) & isnotnull(right), greatest(similarity, lit(0.0)))


def add_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add or replace column `name` with a fingerprint of the full text, `DIGITS` hex digits long.

    The fingerprint depends only on the text, so it is stable across duplicate rows and runs. Null
    text is treated as empty. All rows are preserved, and empty input gives an empty result.
    """
    prepare_executors(docs.sparkSession)
    packed_df = pack_rows(docs, digits=_fingerprints(col(quote_column_name(text))))
    return unpack_rows(packed_df, **{name: col("digits")})


def _fingerprints(text: Column) -> Column:
    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _PORTION_CHARS)
        return pa.concat_arrays(
            [_to_hex(compute_fingerprint_digits(chunk)) for chunk in chunks]
        )

    return compute_fingerprints(text)


def compare_texts(
    rows: DataFrame,
    other_cols: Sequence[str],
    threshold: EditThreshold = EditThreshold(),
    text: str = "text",
) -> DataFrame:
    """Compare each row's text with other text columns in the same row, such as earlier versions.

    Adds or replaces `fingerprint` and, for each of `other_cols`, `<other>_fingerprint`,
    `near_<other>` (the `fingerprint_similarity`) and `edits_to_<other>` (the exact edit distance if
    the texts share a band and are within `threshold`, otherwise null). Nulls, long texts, duplicate
    rows and empty input are handled as in `add_fingerprints`. Requires no shuffle.
    """
    prepare_executors(rows.sparkSession)

    @arrow_udf("fingerprints array<string>, edits array<int>")
    def compare(*columns: pa.Array) -> pa.Array:
        base_texts, *other_texts = text_columns = [
            decode_strings(column) for column in columns
        ]
        digits = compute_fingerprint_digits(
            [text for row in zip(*text_columns) for text in row]
        )
        row_digits = digits.reshape(len(base_texts), len(text_columns), DIGITS)
        edits = [[None] * len(other_texts) for _ in base_texts]
        for col_idx, texts in enumerate(other_texts):
            for row in np.flatnonzero(
                _has_matching_band(row_digits[:, 0], row_digits[:, col_idx + 1])
            ):
                edits[row][col_idx] = threshold.edits_between(
                    base_texts[row], texts[row]
                )
        list_offsets = pa.array(
            len(text_columns) * np.arange(len(base_texts) + 1), pa.int32()
        )
        fingerprints = pa.ListArray.from_arrays(list_offsets, _to_hex(digits))
        fields = [fingerprints, pa.array(edits, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(fields, ["fingerprints", "edits"])

    compared_df = pack_rows(
        rows, found=compare(*[quote_column_name(name) for name in (text, *other_cols)])
    )
    fingerprints = col("found.fingerprints")
    new_columns = {"fingerprint": fingerprints[0]}
    for col_idx, name in enumerate(other_cols):
        new_columns[f"{name}_fingerprint"] = fingerprints[col_idx + 1]
        new_columns[f"near_{name}"] = fingerprint_similarity(
            fingerprints[0], fingerprints[col_idx + 1]
        )
        new_columns[f"edits_to_{name}"] = col("found.edits")[col_idx]
    return unpack_rows(compared_df, **new_columns)


def cluster_similar_texts(
    docs: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate texts and return the key, `class_id` and `kept` for each document.

    Texts are linked if they share a band and are within `threshold` (inclusive). `class_id` is the
    minimum key in the connected component, and `kept` is true if that is the document's own key.
    Links have no false positives, and well over 90% of pairs within the threshold share a band.

    Exact duplicates are collapsed first, and skewed buckets are split into tiles of bounded size.
    Identical texts, including empty strings and duplicate rows, are always linked; null texts never
    are. A null key never identifies a cluster. Other columns are ignored, and empty input gives an
    empty result.
    """
    prepare_executors(docs.sparkSession)
    texts = _select_id_and_text(docs, key, text).withColumn(
        "fingerprint", fingerprint("text")
    )
    sketches = _materialize_sketches(
        texts.withColumn("digits", _fingerprints(col("text")))
    )
    items = duplicates.deduplicate_by_fingerprint(sketches)
    tiles = _group_into_tiles(items, texts)
    edges = tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold), "node long, root long"
    )

    components = duplicates.connected_components(materialize(edges)).withColumn(
        "links", lit(0)
    )
    clusters = duplicates.assign_row_clusters(
        sketches, duplicates.assign_item_clusters(items, components)
    )
    return clusters.drop("n_links").withColumnRenamed("id", key)


def find_known_texts(
    docs: DataFrame,
    known_docs: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    key: str = "doc_id",
    text: str = "text",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Return each document's key, closest known text (`known_id`) and edit distance (`edits`).

    Matches a new batch against a corpus whose `fingerprint_col` came from `add_fingerprints`. These
    fingerprints are reused, and only corpus texts that share a band with the batch are verified.
    Both result columns are null if no candidate is within `threshold`. Ties are broken by the
    smallest key, with nulls last.

    Full texts are compared after deduplicating each side. Identical texts, including empty strings,
    always match; null texts never do. Duplicate rows are preserved and other columns are ignored.
    An empty batch gives an empty result, and an empty corpus matches nothing.
    """
    prepare_executors(docs.sparkSession)

    def tag_source(texts: DataFrame, is_known: bool) -> DataFrame:
        tagged_fingerprint = concat(fingerprint("text"), lit(bytes([is_known])))
        return texts.withColumns(
            {"is_known": lit(is_known), "fingerprint": tagged_fingerprint}
        )

    batch = tag_source(_select_id_and_text(docs, key, text), False)
    batch_sketches = _materialize_sketches(
        batch.withColumn("digits", _fingerprints(col("text")))
    )
    corpus = _select_id_and_text(
        known_docs, key, text, col(quote_column_name(fingerprint_col)).alias("digits")
    )
    candidates = materialize(
        tag_source(_filter_by_matching_band(corpus, batch_sketches), True)
    )
    items = duplicates.deduplicate_by_fingerprint(
        batch_sketches.unionByName(_materialize_sketches(candidates))
    )
    tiles = _group_into_tiles(
        items, union_by_name([batch, candidates]), "is_known", "first_id"
    )

    schema = f"node long, known_id {dict(items.dtypes)['first_id']}, edits int"
    tile_matches = tiles.applyInArrow(lambda tile: _match_tile(tile, threshold), schema)
    best_match = F.min(struct("edits", isnull("known_id"), "known_id")).alias("best")
    closest_matches = (
        tile_matches.groupBy("node")
        .agg(best_match)
        .join(items.select("node", "fingerprint"), "node")
    )
    matched_df = lookup_join(batch_sketches, closest_matches, ["fingerprint"])
    return matched_df.select(col("id").alias(key), "best.known_id", "best.edits")


def _select_id_and_text(
    docs: DataFrame, key: str, text: str, *extra_cols: Column
) -> DataFrame:
    return docs.select(
        col(quote_column_name(key)).alias("id"),
        col(quote_column_name(text)).alias("text"),
        *extra_cols,
    )


def _materialize_sketches(texts: DataFrame) -> DataFrame:
    """Materialize the rows, replacing `text` with `load`, the fraction of a block it occupies."""
    load = greatest(F.length("text") / _BLOCK_CHARS, lit(1 / _BLOCK_TEXTS))
    return materialize(texts.withColumn("load", load).drop("text"))


def _bands() -> Column:
    starts = range(1, DIGITS, BAND_DIGITS)
    return array(
        [xxhash64(lit(n), substring("digits", n, BAND_DIGITS)) for n in starts]
    )


def _filter_by_matching_band(corpus: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep corpus rows that share a band with the batch. A small batch avoids a corpus shuffle."""

    def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        keys_df = materialize(keys_df.distinct())
        return lookup_join(
            prefilter_by_keys(rows, keys_df, keys_df.columns),
            keys_df,
            keys_df.columns,
            "left_semi",
        )

    bucket = explode(_bands()).alias("bucket")
    matched_df = semi_join(corpus.select("digits", bucket), batch.select(bucket))
    return semi_join(corpus, matched_df.select("digits"))


def _group_into_tiles(
    items: DataFrame, texts: DataFrame, *extra_cols: str
) -> GroupedData:
    """Group items that share a band into tiles of bounded size, with their `bands` and `text`."""
    bucket_entries = items.select("node", explode(_bands()).alias("bucket"))
    item_bands = items.select(
        "node", "fingerprint", *extra_cols, _bands().alias("bands")
    )
    assignments = materialize(
        lookup_join(
            duplicates.assign_tiles(bucket_entries, items),
            item_bands,
            ["node"],
            "inner",
        )
    )
    candidate_texts = prefilter_by_keys(
        texts.select("fingerprint", "text"), assignments, ["fingerprint"]
    )
    joined_df = lookup_join(
        assignments,
        candidate_texts.dropDuplicates(["fingerprint"]),
        ["fingerprint"],
        "inner",
    )
    return joined_df.groupBy(duplicates.TILE_KEYS)


class _Tile:
    """The `texts` and `nodes` to compare, either within one block or across two blocks."""

    def __init__(self, rows: pa.Table):
        self.texts = decode_strings(rows["text"])
        self.nodes = rows["node"].to_numpy()
        self._bands = (
            rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        self._blocks = rows["block"].to_numpy()
        self._is_one_block = self._blocks.min() == self._blocks.max()

    def meets(self, one: int, others: slice) -> np.ndarray:
        """Return a mask of the rows in `others` that share a band with row `one`.

        In a two-block tile, only cross-block pairs are eligible.
        """
        is_eligible = self._is_one_block | (self._blocks[others] != self._blocks[one])
        return (self._bands[others] == self._bands[one]).any(axis=1) & is_eligible


def _link_tile(rows: pa.Table, threshold: EditThreshold) -> pa.Table:
    """Return an edge from each linked `node` to its `root`, skipping already connected pairs."""
    tile, roots = _Tile(rows), np.arange(len(rows))
    for idx in range(len(rows)):
        is_candidate = tile.meets(idx, slice(idx))
        while (
            unconnected := np.flatnonzero(is_candidate & (roots[:idx] != roots[idx]))
        ).size:
            other_idx = unconnected[0]
            is_candidate[other_idx] = False
            if (
                threshold.edits_between(tile.texts[idx], tile.texts[other_idx])
                is not None
            ):
                roots[roots == roots[idx]] = roots[other_idx]
    nodes = tile.nodes
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])


def _match_tile(rows: pa.Table, threshold: EditThreshold) -> pa.Table:
    """Find the closest known text for each new `node`, tightening the threshold after each match."""
    rows = rows.sort_by([("is_known", "descending"), ("first_id", "ascending")])
    tile = _Tile(rows)
    num_known = np.count_nonzero(rows["is_known"])
    closest_matches = {}
    for new_idx in range(num_known, len(rows)):
        current_threshold = threshold
        for known_idx in np.flatnonzero(tile.meets(new_idx, slice(num_known))):
            if (
                edits := current_threshold.edits_between(
                    tile.texts[new_idx], tile.texts[known_idx]
                )
            ) is not None:
                closest_matches[new_idx] = known_idx, edits
                if not edits:
                    break
                current_threshold = replace(current_threshold, max_edits=edits - 1)
    known_indices, edits = (
        np.array([*closest_matches.values()], np.int32).reshape(-1, 2).T
    )
    known_ids = rows["first_id"].take(known_indices)
    return pa.table(
        {"node": tile.nodes[[*closest_matches]], "known_id": known_ids, "edits": edits}
    )
