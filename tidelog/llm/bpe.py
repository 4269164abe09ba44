"""Byte-level BPE as a streaming transducer with bounded lookahead.

Unread input can only affect the tokens of the last few bytes, and that number of bytes depends
only on the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder emits every token before this lookahead, so its buffer size is constant regardless of the
length of the text or of any single word.
"""

import json
import sys
import unicodedata
from array import array
from codecs import getincrementaldecoder
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode
from tokenizers.pre_tokenizers import ByteLevel

from tidelog.llm.executors import share
from tidelog.llm.text import BoundedCache, to_list_array, decode_strings

_CHUNK_SIZE = 16_384

# Byte-level pre-tokenization splits text into letters, contractions, digits, other characters
# and whitespace before merges are applied.
_PRETOKENIZE_PATTERN = (
    r" ?{L}++|'(?:[stmd]|re|ve|ll)| ?{N}++| ?[^\s{L}{N}]++|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token to guarantee that it is stable.

    The unstable suffix starts at the end of the input. A merge whose right token may start at that
    boundary extends the suffix over its left token, and only later merges can extend it further.
    A single pass over the merge list therefore finds the longest such chain.
    """
    lookaheads: dict[bytes, int] = defaultdict(int)
    for left, right in merges:
        if left + right in lookaheads:
            raise ValueError(
                f"{left + right!r} is made twice, or after a merge that uses it"
            )
        lookaheads[left] = lookaheads[left + right] = max(
            lookaheads[left], lookaheads[right] + len(left)
        )
    return max(lookaheads.values(), default=0)


class ByteBpe:
    """Streaming byte-level BPE tokenizer whose output matches the `tokenizers` library."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: dict[str, int],
        unassigned: str = "",
    ):
        """`unassigned` lists the characters to exclude from the letter and digit classes."""
        self.ids = ids
        self.merges = merges
        self.special_ids = special_ids
        self.unassigned = unassigned
        self.lookahead = sufficient_lookahead(merges)
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged = [ids[left + right] for left, right in merges]
        self._bytes = {i: token for token, i in ids.items()}
        self._bytes |= {i: token.encode() for token, i in special_ids.items()}
        self._packed = BoundedCache(self._pack)

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a `tokenizers` JSON file, ignoring its truncation, padding and template settings."""
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(config)
        placeholders = count(0x100)
        byte_decoder = {
            byte if byte in _PRINTABLE_BYTES else next(placeholders): byte
            for byte in range(256)
        }
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            t: i for t, i in config["model"]["vocab"].items() if t not in special_ids
        }
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in vocabulary
        }
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        return cls(
            {token_bytes[token]: i for token, i in vocabulary.items()},
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            special_ids,
            _chars_unknown_to_tokenizers(),
        )

    def __reduce__(self):
        return type(self), (self.ids, self.merges, self.special_ids, self.unassigned)

    def encode(self, chunks: Iterable[str]) -> Iterator[array]:
        """Yield the newly stable token ids after each text chunk, then flush the remainder."""
        pending_text, unmerged = "", b""
        for chunk in chunks:
            ids, pending_text, unmerged = self._advance(
                pending_text + chunk, unmerged, at_end=False
            )
            yield ids
        yield self._advance(pending_text, unmerged, at_end=True)[0]

    def decode(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the fully decoded characters after each chunk of ids, then flush the remainder.

        At most three bytes of an incomplete character are buffered. Invalid UTF-8 bytes become
        U+FFFD, and out-of-vocabulary ids are skipped.
        """
        decoder = getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            tokens = self._bytes_by_id.take(np.asarray(ids, np.int64) + 1, mode="clip")
            yield decoder.decode(b"".join(tokens.tolist()))
        yield decoder.decode(b"", final=True)

    def _advance(
        self, text: str, unmerged: bytes, at_end: bool
    ) -> tuple[array, str, bytes]:
        """Run one transducer step and return the stable ids and the next state.

        The state holds the text whose pre-tokenization may still change and, within a long piece,
        the preceding bytes whose tokens are not yet stable.
        """
        ids = array("i")
        *segments, tail = self._specials.split(text)
        for plain_text, special_token in zip(segments[::2], segments[1::2]):
            self._emit(ids, unmerged, self._split(plain_text))
            ids.append(self.special_ids[special_token])
            unmerged = b""
        if at_end:
            self._emit(ids, unmerged, self._split(tail))
            return ids, "", b""

        special_start = self._start_of_special(tail)
        pieces = self._split(tail[:special_start])
        # More input can change the last two pieces: "'" and "l" may become "'ll".
        is_long = bool(pieces) and len(pieces[-1]) > self.lookahead + 4
        num_stable_pieces = max(len(pieces) - (1 if is_long else 2), 0)
        if num_stable_pieces:
            self._emit(ids, unmerged, pieces[:num_stable_pieces])
            unmerged = b""
        pending_text = "".join(pieces[num_stable_pieces:])
        if is_long:
            # Two characters are enough for pre-tokenization to resume in the same character class.
            stable_ids, unmerged = self._stable_tokens(
                unmerged + pending_text[:-2].encode()
            )
            ids.extend(stable_ids)
            pending_text = pending_text[-2:]
        return ids, pending_text + tail[special_start:], unmerged

    def _emit(self, ids: array, unmerged: bytes, pieces: list[str]) -> None:
        """Append the tokens of complete pieces to `ids`, prefixing the first with `unmerged`."""
        if unmerged:
            ids.extend(self._all_tokens(unmerged + pieces[0].encode()))
            pieces = pieces[1:]
        ids.frombytes(b"".join(map(self._packed.__getitem__, pieces)))

    def _pack(self, piece: str) -> bytes:
        return array("i", self._all_tokens(piece.encode())).tobytes()

    def _all_tokens(self, piece: bytes) -> list[int]:
        stable_ids, remainder = self._stable_tokens(piece)
        return stable_ids + self._merge(remainder)

    def _stable_tokens(self, data: bytes) -> tuple[list[int], bytes]:
        """Encode a piece's prefix with a sliding window; return stable ids and remaining bytes."""
        stable_ids = []
        offset = 0
        window_size = self._window
        while len(data) - offset > window_size:
            limit = offset + window_size - self.lookahead
            for token_id in self._merge(data[offset : offset + window_size]):
                if offset + len(self._bytes[token_id]) > limit:
                    break
                stable_ids.append(token_id)
                offset += len(self._bytes[token_id])
        return stable_ids, data[offset:]

    def _merge(self, data: bytes) -> list[int]:
        """Apply standard BPE to at most one window of bytes, lowest rank first, left to right."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._merged)
        ids = [self._byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != no_merge_rank:
            pos = ranks.index(min_rank)
            ids[pos] = token_id = self._merged[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], token_id), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((token_id, ids[pos + 1]), no_merge_rank)
        return ids

    def _split(self, text: str) -> list[str]:
        unassigned_pattern, fast_pattern, strict_pattern = self._patterns
        pattern = (
            fast_pattern
            if text.isascii() or not unassigned_pattern.search(text)
            else strict_pattern
        )
        return pattern.findall(text, concurrent=False)

    def _start_of_special(self, text: str) -> int:
        """Return the offset of a trailing partial special token, or `len(text)` if none."""
        search_start = max(len(text) - max(map(len, self.special_ids), default=0), 0)
        partial_match = self._specials.search(text, search_start, partial=True)
        return partial_match.start() if partial_match else len(text)

    @cached_property
    def _specials(self) -> regex.Pattern:
        return regex.compile(
            f"({'|'.join(map(regex.escape, self.special_ids)) or '(?!)'})"
        )

    @cached_property
    def _patterns(self) -> tuple[regex.Pattern, regex.Pattern, regex.Pattern]:
        """A pattern that detects possible `unassigned` characters, then the fast and strict split
        patterns. Only the strict one respects `unassigned`, and it is several times slower.
        """
        fast_pattern = regex.compile(
            _PRETOKENIZE_PATTERN.format(L=r"\p{L}", N=r"\p{N}")
        )
        if not self.unassigned:
            return regex.compile("^(?!)"), fast_pattern, fast_pattern
        code_points = np.unique([ord(char) for char in self.unassigned])
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        strict_pattern = _PRETOKENIZE_PATTERN.format(
            L=rf"[\p{{L}}--[{ranges}]]", N=rf"[\p{{N}}--[{ranges}]]"
        )
        unassigned_pattern = f"[{chr(code_points[0])}-{chr(code_points[-1])}]"
        return (
            regex.compile(unassigned_pattern),
            fast_pattern,
            regex.compile(strict_pattern, regex.V1),
        )

    @cached_property
    def _window(self) -> int:
        """Window size in bytes that guarantees the window's first token is stable."""
        return self.lookahead + max(map(len, self.ids))

    @cached_property
    def _bytes_by_id(self) -> np.ndarray:
        """Token bytes indexed by id + 1, with an empty sentinel at each end."""
        return np.array(
            [self._bytes.get(i, b"") for i in range(-1, max(self._bytes) + 2)], object
        )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *[
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ],
        *[
            a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
            if a != b
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@cache
def _chars_unknown_to_tokenizers() -> str:
    """Return the letters and digits that are newer than the Unicode tables in `tokenizers`."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return "".join(
        char
        for char in regex.findall(r"[\p{L}\p{N}]", characters)
        if unicodedata.category(char) == "Cn" and len(pre_tokenize("!" + char)) == 1
    )


def _chunks(sequence: Sequence) -> Iterator[Sequence]:
    return (
        sequence[start : start + _CHUNK_SIZE]
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )


def _encode_batch(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    packed = [b"".join(bpe.encode(_chunks(text))) for text in decode_strings(texts)]
    ids = np.frombuffer(b"".join(packed), np.int32)
    return to_list_array([len(row) // ids.itemsize for row in packed], ids)


def _decode_batch(bpe: ByteBpe, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    rows = np.split(ids, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))[
        :-1
    ]
    return pa.array(["".join(bpe.decode(_chunks(row))) for row in rows], pa.string())


def encode(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Tokenize each text into a `token_ids` column, without truncation or a shuffle.

    Null or empty text produces an empty array. Special tokens in the text map to their ids, but
    none are inserted. Rows are encoded independently, so duplicate rows and nulls in other columns
    are preserved, and empty input produces empty output. Replaces any existing `token_ids` column.
    """
    shared_bpe = share(docs.sparkSession, bpe)

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return _encode_batch(shared_bpe.value, texts)

    # The explode stops Catalyst from re-running the encoder for each Python UDF that uses the ids.
    return docs.withColumn("token_ids", explode(F.array(bpe_encode(text_col))))


def decode(
    docs: DataFrame, bpe: ByteBpe, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a `decoded` column.

    A null or empty array produces an empty string; null and unknown ids are skipped. Rows are
    preserved as in `encode`. Replaces any existing `decoded` column.
    """
    shared_bpe = share(docs.sparkSession, bpe)

    @arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(shared_bpe.value, id_lists)

    return docs.withColumn("decoded", bpe_decode(token_ids_col))


def encode_and_decode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Combine `encode` and `decode`, using one Python worker per task instead of two."""
    shared_bpe = share(docs.sparkSession, bpe)
    output_cols = ["token_ids", "decoded"]

    @arrow_udf("token_ids array<int>, decoded string")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(shared_bpe.value, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(shared_bpe.value, ids)], output_cols
        )

    result = bpe_round_trip(text_col)
    return docs.withColumns({name: result[name] for name in output_cols})
