"""Token counting for unigram vocabularies using a count-only Viterbi search.

An Aho-Corasick automaton finds the vocabulary pieces in a text. Each position stores only the
score and token count of the best path ending there, so no lattice or backtracking is needed.
"""

from collections.abc import Iterator
from functools import cached_property
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tidelog.llm.executors import share
from tidelog.llm.text import BoundedCache, decode_strings

# Unigram tokenizers score an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Patterns for splitting normalized text into segments. ▁ represents a space.
_CHAR_CLASS_SPLIT_PATTERN = regex.compile(r"▁*[\p{L}\p{M}]+|▁*[^▁\p{L}\p{M}]+|▁+")
_SPACE_SPLIT_PATTERN = regex.compile(r"▁*[^▁]+|▁+")
_NO_SPLIT_PATTERN = regex.compile(r"(?s).+")


class UnigramCounter:
    """Counts tokens in the highest-scoring segmentation under a SentencePiece vocabulary.

    Follows unigram tokenizer semantics. Scores accumulate in double precision, and ties go to the
    path whose last piece starts earliest. Out-of-vocabulary characters count as one token per
    UTF-8 byte if the vocabulary supports byte fallback; otherwise consecutive ones count as a
    single unknown token. Control pieces such as `<s>` never match text.
    """

    def __init__(self, model: bytes):
        self.model = model

    @classmethod
    def from_file(cls, path: str) -> "UnigramCounter":
        """Load a `.model` file, using its pieces and scores regardless of its model type."""
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self.model,)

    def count(self, text: str) -> int:
        segments = self._segments.findall(
            self._processor.normalize(text), concurrent=False
        )
        return sum(map(self._counted.__getitem__, segments))

    def _viterbi(self, segment: str) -> int:
        scores = [0.0] + [-inf] * len(segment)
        counts = [0] * (len(segment) + 1)
        ends_with_unknown = [False] * len(counts)
        for last_index, (length, score, is_unknown) in self._matches(segment):
            end = last_index + 1
            start = last_index + 1 - length
            if scores[start] + score > scores[end]:
                scores[end], ends_with_unknown[end] = scores[start] + score, is_unknown
                if not is_unknown:
                    counts[end] = counts[start] + 1
                elif self._has_bytes:
                    counts[end] = counts[start] + len(segment[last_index].encode())
                else:
                    counts[end] = counts[start] + (not ends_with_unknown[start])
        return counts[-1]

    def _matches(self, segment: str) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        """Iterate over matched pieces and unknown characters by end index, longest first on ties."""
        piece_matches = self._automaton.iter(segment)
        if self._characters.issuperset(segment):
            return piece_matches
        unknown_piece = (1, self._unknown_score, True)
        unknown_matches = [
            (i, unknown_piece)
            for i, char in enumerate(segment)
            if char not in self._characters
        ]
        return iter(
            sorted([*piece_matches, *unknown_matches], key=lambda match: match[0])
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _scores(self) -> dict[str, float]:
        processor = self._processor
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        return {processor.id_to_piece(i): processor.get_score(i) for i in piece_ids}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self._scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self._scores.values()) - _UNKNOWN_PENALTY

    @cached_property
    def _has_bytes(self) -> bool:
        return self._processor.is_byte(self._processor.piece_to_id("<0x00>"))

    @cached_property
    def _segments(self) -> regex.Pattern:
        """The finest-grained split pattern whose boundaries no token can span.

        Every path passes through these boundaries, so segments can be searched independently and
        repeated segments only need to be searched once.
        """
        patterns = [_CHAR_CLASS_SPLIT_PATTERN] * self._has_bytes + [
            _SPACE_SPLIT_PATTERN
        ] * ("▁" in self._characters)
        return next(
            (
                pattern
                for pattern in patterns
                if all(map(pattern.fullmatch, self._scores))
            ),
            _NO_SPLIT_PATTERN,
        )

    @cached_property
    def _counted(self) -> BoundedCache:
        return BoundedCache(self._viterbi)


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full text, without a shuffle.

    Null and empty texts have 0 tokens. Rows are processed independently, so duplicates and nulls in
    other columns are preserved, and empty input produces empty output. An existing `n_tokens`
    column is overwritten.
    """
    shared_counter = share(docs.sparkSession, counter)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(shared_counter.value.count, decode_strings(texts)), pa.int64()
        )

    return docs.withColumn("n_tokens", token_count(text_col))
