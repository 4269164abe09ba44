"""Fill-in-the-middle (FIM) transformation of training data for autoregressive models.

Each text is split at two random unit boundaries, and the middle is moved to the end, with sentinels
marking each segment (Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle", 2022).

Split points are found without decoding. A batch's UTF-8 buffer is viewed as 64-bit words, and
bitwise arithmetic flags the last byte of each unit, eight bytes at a time. Cumulative popcounts
locate the word containing the nth flag, and one multiplication locates its byte (Vigna, "Broadword
Implementation of Rank/Select Queries", 2008). Built-in Spark functions slice and concatenate the
segments, with no shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    posexplode,
    substr,
    substring_index,
    when,
)

from tidelog.llm.draws import seeded_random_ints
from tidelog.llm.executors import prepare_executors
from tidelog.llm.rows import pack_rows, quote_column_name, unpack_rows
from tidelog.llm.text import (
    to_list_array,
    offsets,
    sizes_to_group_indices,
    to_utf8_bytes,
)

_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = 0x80 * _EACH_BYTE

_CUT_FIELDS = ["units", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars"]


def _in_range(words: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    """Return a top-bit mask of the bytes in an inclusive ASCII range. Sums never carry across bytes."""
    low_bits = words & ~_TOP_BITS
    at_least_min = low_bits + (0x80 - ord(min_char)) * _EACH_BYTE
    above_max = low_bits + (0x7F - ord(max_char)) * _EACH_BYTE
    return at_least_min & ~above_max & ~words & _TOP_BITS


def _next_byte_mask(mask: np.ndarray) -> np.ndarray:
    return (mask >> 8) | (np.roll(mask, -1) << 56)


def _character_ends(words: np.ndarray) -> np.ndarray:
    continuation_mask = words & ~(words << 1) & _TOP_BITS
    return ~_next_byte_mask(continuation_mask) & _TOP_BITS


def _token_ends(words: np.ndarray) -> np.ndarray:
    letter_mask = _in_range(words | 0x20 * _EACH_BYTE, "a", "z")
    return _character_ends(words) & ~(letter_mask & _next_byte_mask(letter_mask))


def _line_ends(words: np.ndarray) -> np.ndarray:
    return _in_range(words, "\n", "\n")


_UNIT_ENDS = {"character": _character_ends, "token": _token_ends, "line": _line_ends}


@dataclass(frozen=True)
class InfillConfig:
    """Configuration for the FIM transformation.

    `unit` is the split granularity: 'character', 'line', or 'token' (a run of ASCII letters or any
    other single character). `percent` of the texts are transformed, and `suffix_first_percent` of
    those put the suffix first. `sentinels` mark the start of the prefix, suffix and middle.
    """

    unit: str = "token"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in _UNIT_ENDS:
            raise ValueError(f"the unit must be one of {', '.join(_UNIT_ENDS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages lie between 0 and 100")
        nested = any(
            sentinel in other for sentinel, other in permutations(self.sentinels, 2)
        )
        overlapping = any(
            other.startswith(sentinel[start:])
            for sentinel, other in product(self.sentinels, repeat=2)
            for start in range(1, len(sentinel))
        )
        if nested or overlapping:
            raise ValueError(
                "sentinels that can overlap would make the output ambiguous"
            )


class _ByteBitmap:
    """A rank/select bitmap of byte positions, stored as the top bit of each byte in 64-bit words."""

    def __init__(self, mask: np.ndarray, extra_positions: np.ndarray):
        mask.view(np.uint8)[extra_positions] = 0x80
        self._marks = mask
        self._before = np.append(0, np.cumsum(np.bitwise_count(mask), dtype=np.int64))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the flagged bytes before each position."""
        word_idx = positions >> 3
        bit_offset = 8 * (positions & 7).astype(np.uint64)
        preceding_mask = (np.uint64(1) << bit_offset) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._marks[word_idx] & preceding_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position just after the flagged byte at each 1-based rank."""
        word_idx = np.searchsorted(self._before, ranks) - 1
        rank_in_word = (ranks - self._before[word_idx]).astype(np.uint64)
        # The multiplication stores a cumulative flag count in each byte. The subtraction leaves the
        # top bit set only in bytes whose count is at least the requested rank.
        prefix_sums = (self._marks[word_idx] >> 7) * _EACH_BYTE
        at_least_rank = (
            (prefix_sums | _TOP_BITS) - rank_in_word * _EACH_BYTE
        ) & _TOP_BITS
        return 8 * word_idx + 9 - np.bitwise_count(at_least_rank)


def _find_unit_boundaries(
    content: np.ndarray, text_offsets: np.ndarray, *units: str
) -> list[_ByteBitmap]:
    """Build a bitmap of unit-ending bytes per unit type. A text's last byte always ends a unit."""
    words = np.zeros(len(content) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(content)] = content
    return [
        _ByteBitmap(_UNIT_ENDS[unit](words), text_offsets[text_offsets > 0] - 1)
        for unit in units
    ]


def find_cuts(texts: pa.Array, random_ints: np.ndarray, unit: str) -> pa.StructArray:
    """Return each text's unit count (`units`) and the lengths of its prefix and middle.

    `random_ints` has two rows, one per split point. Each value modulo (unit count + 1) gives the
    number of units before that split.
    """
    content, text_offsets = to_utf8_bytes(texts)
    unit_ends, character_ends = _find_unit_boundaries(
        content, text_offsets, unit, "character"
    )
    unit_offsets = unit_ends.rank(text_offsets)
    unit_counts = np.diff(unit_offsets)
    splits = np.vstack(
        [np.zeros_like(unit_counts), np.sort(random_ints % (unit_counts + 1), axis=0)]
    )
    positions = np.tile(text_offsets[:-1], (3, 1))
    positions[splits > 0] = unit_ends.select((unit_offsets[:-1] + splits)[splits > 0])
    lengths = [
        *np.diff(positions, axis=0),
        *np.diff(character_ends.rank(positions), axis=0),
    ]
    return pa.StructArray.from_arrays([unit_counts, *lengths], _CUT_FIELDS)


def find_contexts(texts: pa.Array, unit: str, max_units: int) -> pa.ListArray:
    """Split each text into the fewest chunks of at most `max_units`, equal in size to within one unit."""
    content, text_offsets = to_utf8_bytes(texts)
    [unit_ends] = _find_unit_boundaries(content, text_offsets, unit)
    unit_offsets = unit_ends.rank(text_offsets)
    unit_counts = np.diff(unit_offsets)
    n_chunks = np.maximum(-(-unit_counts // max_units), 1)
    text_idx = sizes_to_group_indices(n_chunks)
    splits = (
        (np.arange(len(text_idx)) - offsets(n_chunks)[text_idx])
        * unit_counts[text_idx]
        // n_chunks[text_idx]
    )
    starts = text_offsets[text_idx]
    starts[splits > 0] = unit_ends.select((unit_offsets[text_idx] + splits)[splits > 0])
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(content))),
        pa.py_buffer(content),
    ]
    contexts = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return to_list_array(n_chunks, contexts.cast(pa.binary()))


def fill_in_middle(
    docs: DataFrame,
    config: InfillConfig = InfillConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the FIM training text as `output`, along with columns describing the transformation.

    `form` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain' (unchanged).
    `units` is the unit count. `prefix_chars` and `middle_chars` are lengths in code points, and are
    null for plain rows. These five columns overwrite existing columns of the same name.

    Split points and form are deterministic given the seed and key, so retries and duplicate rows
    produce the same output. The middle is empty if the split points are equal. Null keys and texts
    are treated as empty strings. Texts that are empty or contain a sentinel stay plain. Texts are
    never truncated or chunked. All rows are returned, and empty input gives an empty DataFrame.
    """
    prepare_executors(docs.sparkSession)
    random_ints = seeded_random_ints(col(quote_column_name(key)), config.seed, 4)
    rows = pack_rows(
        docs, whole=coalesce(quote_column_name(text), lit("")), draws=random_ints
    )
    return _apply_infilling(rows, config)


def fill_in_contexts(
    docs: DataFrame,
    context_units: int,
    config: InfillConfig = InfillConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply `fill_in_middle` to chunks of at most `context_units` units, with one row per chunk.

    If a long text is transformed as a whole, its prefix, suffix and middle never appear in the same
    context window. This function first splits each text evenly into the fewest chunks that fit.
    Each row has the document's other columns, the chunk as its text, and the 0-based chunk index as
    `context`, which overwrites any column of that name. Concatenating the chunks in index order
    reproduces the text.

    A chunk's split points and form are derived from the key and chunk index. A text that fits in
    one chunk gets the same output as from `fill_in_middle`. A sentinel forces only the chunk that
    contains it to stay plain. A null or empty text yields one empty chunk. Null keys, duplicate
    rows and empty input are handled as in `fill_in_middle`. No shuffle is required.
    """
    if context_units < 1:
        raise ValueError("a context has room for at least one unit")
    prepare_executors(docs.sparkSession)

    @arrow_udf("array<binary>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        return find_contexts(texts, config.unit, context_units)

    # Clear the text before exploding to avoid copying the full document into every chunk's row.
    without_text = col("row").withField(quote_column_name(text), lit("")).alias("row")
    rows = pack_rows(
        docs,
        id=quote_column_name(key),
        runs=chunk_texts(col(quote_column_name(text)).cast("binary")),
    )
    chunks = rows.select(without_text, "id", "runs").select(
        "row", "id", posexplode("runs")
    )
    chunk_key = concat_ws("/", col("id").cast("string"), nullif("pos", lit(0)))
    input_cols = {
        "whole": col("col").cast("string"),
        "draws": seeded_random_ints(chunk_key, config.seed, 4),
    }
    extra_cols = {text: col("whole"), "context": col("pos")}
    return _apply_infilling(chunks.withColumns(input_cols), config, extra_cols)


def _apply_infilling(
    rows: DataFrame, config: InfillConfig, extra_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Apply FIM to the `whole` column using the random values in `draws`, then unpack the rows."""

    @arrow_udf(", ".join(f"{name} long" for name in _CUT_FIELDS))
    def compute_splits(texts: pa.Array, rand_a: pa.Array, rand_b: pa.Array) -> pa.Array:
        return find_cuts(
            texts, np.stack([rand_a.to_numpy(), rand_b.to_numpy()]), config.unit
        )

    text, random_ints = col("whole"), col("draws")
    is_ineligible = reduce(or_, map(text.contains, config.sentinels), text == "")
    form = (
        when(is_ineligible | (random_ints[2] % 100 >= config.percent), "plain")
        .when(random_ints[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    with_splits = rows.withColumns(
        {
            "form": form,
            "cut": compute_splits(text.cast("binary"), random_ints[0], random_ints[1]),
        }
    )
    is_transformed = col("form") != "plain"
    return unpack_rows(
        with_splits,
        **extra_cols or {},
        units=col("cut.units"),
        form=col("form"),
        prefix_chars=when(is_transformed, col("cut.prefix_chars")),
        middle_chars=when(is_transformed, col("cut.middle_chars")),
        output=_format_output(text, col("cut"), col("form"), config.sentinels),
    )


def _format_output(
    text: Column, lengths: Column, form: Column, sentinels: tuple[str, ...]
) -> Column:
    def build_segment(
        sentinel: str, offset: Column, length: Column | None = None
    ) -> Column:
        content = substr(text.cast("binary"), offset + 1, length)
        return concat(lit(sentinel), content.cast("string"))

    prefix = build_segment(sentinels[0], lit(0), lengths.prefix_bytes)
    suffix = build_segment(sentinels[1], lengths.prefix_bytes + lengths.middle_bytes)
    middle = build_segment(sentinels[2], lengths.prefix_bytes, lengths.middle_bytes)
    return (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )


def restore_text(
    output: Column, form: Column, config: InfillConfig = InfillConfig()
) -> Column:
    """Reconstruct the original text by splitting `fill_in_middle` output on its sentinels."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.sentinels

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        prefix = extract_between(prefix_sentinel, prefix_end)
        suffix = extract_between(suffix_sentinel, suffix_end)
        return concat(prefix, substring_index(output, middle_sentinel, -1), suffix)

    return (
        when(
            form == "psm",
            reassemble(prefix_end=suffix_sentinel, suffix_end=middle_sentinel),
        )
        .when(
            form == "spm",
            reassemble(prefix_end=middle_sentinel, suffix_end=prefix_sentinel),
        )
        .otherwise(output)
    )
