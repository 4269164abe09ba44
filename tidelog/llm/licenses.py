"""License detection for every file in a set of repositories.

Passages are matched to license templates by the cosine similarity of sparse TF-IDF vectors of word
unigrams and bigrams. A file that declares no license inherits one from the license file in its
nearest ancestor directory, which is found by joining on ancestor paths.

A file that declares an unrecognized license is never assigned a similar or inherited one.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from tidelog.llm.executors import share
from tidelog.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tidelog.llm.rows import quote_column_name, unpack_rows
from tidelog.llm.text import (
    NormalizedTexts,
    count_terms,
    find_sorted,
    hash_ngrams,
    iter_text_chunks,
    offsets,
    sizes_to_group_indices,
)
from tidelog.operators.joins import lookup_join
from tidelog.sources.scratch import materialize

# The SPDX value for a license that is present but couldn't be identified.
UNKNOWN_LICENSE = "NOASSERTION"

# Matches license file names, such as LICENSE, COPYING.LESSER or LICENSE-MIT.txt.
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_]\w+(\.\d+)*)*(\.(txt|md|rst|lesser))?$"
)

# Templates are broadcast, so their size is capped. The limit is several times the full SPDX list.
MAX_TEMPLATE_CHARS = 20_000_000

# A line is part of a notice if at least this fraction of its unigrams and bigrams are in templates.
_NOTICE_RATIO = 0.5

_PASSAGE_BATCH_SIZE = 256

# Matches an SPDX tag and captures its license expression, if well-formed.
_SPDX_ID_PATTERN = r"\(*[A-Za-z0-9](?:[\w.:-]*\w)?\+?\)*"
_SPDX_TAG_PATTERN = re.compile(
    rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID_PATTERN}(?: +(?i:AND|OR|WITH) +{_SPDX_ID_PATTERN})*)?"
)

# Matches a generic declaration, such as "released under the ... license".
_DECLARATION_PATTERN = re.compile(
    r"(?is)(licen[cs]ed|released|distributed)\W+under\b.{0,80}?licen[cs]e"
)

# Templates up to this length need a version check, as little else differs between versions.
_NOTICE_WORDS = 60

# A license file longer than this is assumed to be more than an "All rights reserved" notice.
_RIGHTS_RESERVED_CHARS = 400


class TemplateIndex:
    """An inverted index of templates as L2-normalized TF-IDF vectors.

    The IDF is computed over the licenses, so distinguishing terms get the highest weights and a
    file's result doesn't depend on which other files are scanned.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
            )
        templates = sorted(templates)
        self.licenses = [name for name, _ in templates]
        normalized = NormalizedTexts([text for _, text in templates])
        self._words = normalized.word_counts
        self._versions = [
            (
                _extract_version_numbers(name) & _extract_version_numbers(text)
                if word_count <= _NOTICE_WORDS
                else set()
            )
            for (name, text), word_count in zip(templates, self._words)
        ]
        terms, self._templates, counts = _count_unigrams_and_bigrams(
            normalized.word_hashes(), sizes_to_group_indices(self._words)
        )
        self._terms, term_ids, posting_counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._bounds = offsets(posting_counts)

        names, template_to_license = np.unique(self.licenses, return_inverse=True)
        term_license_pairs = np.unique(
            np.column_stack([term_ids, template_to_license[self._templates]]), axis=0
        )
        self._unseen_idf = 1 + np.log(1 + len(names))
        self._idf = self._unseen_idf - np.log1p(np.bincount(term_license_pairs[:, 0]))
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        self._weights = (
            weights / np.sqrt(np.bincount(self._templates, weights**2))[self._templates]
        )

    def detect(
        self, texts: list[str], threshold: float
    ) -> list[tuple[str, float, int] | None]:
        """Return each text's declared license, cosine similarity and 1-based start line, or None.

        Each passage is matched to its most similar template and must mention that license's
        version. Passages that meet the threshold are ranked by longest template, then highest
        similarity, then earliest line. Any license, even an unrecognized one, takes precedence over
        "All rights reserved". An SPDX tag needs no template and overrides all other matches.
        """
        lines = [text.split("\n") for text in texts]
        line_counts = [len(text_lines) for text_lines in lines]
        line_to_text = sizes_to_group_indices(line_counts)
        line_offsets = offsets(line_counts)
        normalized = NormalizedTexts(
            [line for text_lines in lines for line in text_lines]
        )
        word_hashes = normalized.word_hashes()
        word_to_line = sizes_to_group_indices(normalized.word_counts)

        best_matches: dict[int, tuple] = {}
        for start_mask in self._passage_starts(
            word_hashes, normalized.word_counts, line_to_text
        ):
            word_to_passage = (np.cumsum(start_mask) - 1)[word_to_line]
            passage_ids, template_ids, similarities = self._closest(
                word_hashes, word_to_passage, threshold
            )
            passage_bounds = np.append(np.flatnonzero(start_mask), len(start_mask))
            for passage_id, template_id, similarity in zip(
                passage_ids, template_ids, similarities
            ):
                text_id = line_to_text[passage_bounds[passage_id]]
                start, end = (
                    passage_bounds[passage_id : passage_id + 2] - line_offsets[text_id]
                )
                name = self.licenses[template_id]
                if not self._versions[template_id] <= _extract_version_numbers(
                    " ".join(lines[text_id][start:end])
                ):
                    name = UNKNOWN_LICENSE
                sort_key = (
                    name == ALL_RIGHTS_RESERVED,
                    name == UNKNOWN_LICENSE,
                    -self._words[template_id],
                )
                candidate = (sort_key, -similarity, start, name)
                best_matches[text_id] = min(
                    candidate, best_matches.get(text_id, candidate)
                )

        matches: list = [None] * len(texts)
        for text_id, (_, negated_similarity, line, name) in best_matches.items():
            matches[text_id] = (name, float(-negated_similarity), int(line) + 1)
        return list(map(_resolve_declared_license, texts, matches))

    def _passage_starts(
        self, word_hashes: np.ndarray, word_counts: np.ndarray, line_to_text: np.ndarray
    ) -> list[np.ndarray]:
        """Return a mask of passage start lines for each of four segmentations: lines,
        paragraphs, runs of license notice lines, and whole texts."""
        num_lines = len(line_to_text)
        has_words = word_counts > 0
        starts_text = np.diff(line_to_text, prepend=-1) != 0
        starts_paragraph = has_words & ~np.roll(has_words, 1)

        terms, line_ids, _ = _count_unigrams_and_bigrams(
            word_hashes, sizes_to_group_indices(word_counts)
        )
        known_counts = np.bincount(
            line_ids[find_sorted(self._terms, terms)[0]], minlength=num_lines
        )
        is_notice = (
            known_counts >= _NOTICE_RATIO * np.bincount(line_ids, minlength=num_lines)
        )[has_words]
        starts_run = np.zeros(num_lines, bool)
        starts_run[has_words] = is_notice != np.roll(is_notice, 1)
        return [
            starts_text | start_mask
            for start_mask in (has_words, starts_paragraph, starts_run, False)
        ]

    def _closest(
        self, word_hashes: np.ndarray, word_to_passage: np.ndarray, threshold: float
    ) -> tuple[list[int], list[int], list[float]]:
        """Return the passages that meet the threshold, their best templates and the similarities."""
        terms, passage_ids, counts = _count_unigrams_and_bigrams(
            word_hashes, word_to_passage
        )
        in_vocab, term_ids = find_sorted(self._terms, terms)
        idf = np.full(len(terms), self._unseen_idf)
        idf[in_vocab] = self._idf[term_ids]
        weights = (1 + np.log(counts)) * idf
        weights = (
            weights[in_vocab]
            / np.sqrt(np.bincount(passage_ids, weights**2))[passage_ids[in_vocab]]
        )
        passage_ids = passage_ids[in_vocab]

        # Prune passages: the norm over in-vocabulary terms is an upper bound on cosine similarity.
        candidate_ids = np.flatnonzero(
            np.sqrt(np.bincount(passage_ids, weights**2)) + 1e-9 >= threshold
        )
        matches: tuple[list, list, list] = ([], [], [])
        for start in range(0, len(candidate_ids), _PASSAGE_BATCH_SIZE):
            batch = candidate_ids[start : start + _PASSAGE_BATCH_SIZE]
            entries, rows = find_sorted(batch, passage_ids)
            similarities = self._cosines(
                len(batch), rows, term_ids[entries], weights[entries]
            )
            meets_threshold = similarities.max(axis=1) >= threshold
            for column, values in zip(
                matches, (batch, similarities.argmax(axis=1), similarities.max(axis=1))
            ):
                column.extend(values[meets_threshold])
        return matches

    def _cosines(
        self, num_rows: int, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute dot products of sparse rows with all templates, rounded so equal scores tie."""
        posting_counts = np.diff(self._bounds)[terms]
        entry_ids = sizes_to_group_indices(posting_counts)
        postings = (
            self._bounds[terms][entry_ids]
            + np.arange(len(entry_ids))
            - offsets(posting_counts)[entry_ids]
        )
        similarities = np.zeros((num_rows, len(self.licenses)))
        products = weights[entry_ids] * self._weights[postings]
        np.add.at(similarities, (rows[entry_ids], self._templates[postings]), products)
        return similarities.round(9)


def _extract_version_numbers(text: str) -> set[str]:
    return {number.removesuffix(".0") for number in re.findall(r"\d+(?:\.\d+)*", text)}


def _resolve_declared_license(text: str, matched: tuple | None) -> tuple | None:
    """Return the template match, unless an SPDX tag or an unrecognized declaration overrides it."""
    if regex_match := _SPDX_TAG_PATTERN.search(text):
        name = regex_match[1] or UNKNOWN_LICENSE
        similarity = 1.0
    elif matched and matched[0] != ALL_RIGHTS_RESERVED or "licen" not in text.lower():
        return matched
    else:
        regex_match = _DECLARATION_PATTERN.search(text)
        name = UNKNOWN_LICENSE
        similarity = None
    return (
        (name, similarity, text.count("\n", 0, regex_match.start()) + 1)
        if regex_match
        else matched
    )


def _count_unigrams_and_bigrams(
    word_hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `count_terms` to unigrams and to bigrams that don't cross a group boundary."""
    same_group = group_ids[1:] == group_ids[:-1]
    bigrams = hash_ngrams(word_hashes, 2)[same_group]
    return count_terms(
        np.append(word_hashes, bigrams), np.append(group_ids, group_ids[1:][same_group])
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return each file with its effective license, dropping the text column.

    `templates` are (license name, template text) pairs. Texts of any length are scanned in full, so
    a header is detected anywhere in the file. These columns are added or replaced:

    - `license`: the name; `NOASSERTION` for a declaration or license file that matches no template;
      otherwise null;
    - `license_origin`: `header`, `license_file` or `inherited`;
    - `license_path`, `license_line`, `similarity`: the match's location and cosine similarity.

    An inherited license overrides a header that only says "All rights reserved". Ties between
    templates are broken by name. If a directory has several license files, the closest match is
    inherited, with ties broken by path. Null or empty text declares no license. Files with a null
    repository or path neither inherit a license nor pass one on. All rows are returned, including
    duplicates, and empty input gives empty output.
    """
    path_parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    passthrough_cols = [quote_column_name(name) for name in files.drop(text).columns]
    scanned = materialize(
        files.select(
            struct(*passthrough_cols).alias("row"),
            col(repository).alias("repository"),
            col(path).alias("path"),
            F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                "directory"
            ),
            try_element_at(path_parts, lit(-1))
            .rlike(_LICENSE_FILE_PATTERN)
            .alias("is_license_file"),
            (length(text) > _RIGHTS_RESERVED_CHARS).alias("is_long"),
            _detect_licenses(files, TemplateIndex(templates), threshold, text).alias(
                "stated"
            ),
        )
    )
    is_rights_reserved = col("stated.license") == ALL_RIGHTS_RESERVED
    has_unknown_terms = is_rights_reserved & col("is_license_file") & col("is_long")
    scanned = scanned.withColumn(
        "stated", when(has_unknown_terms, None).otherwise(col("stated"))
    )
    declared_license = struct(
        coalesce("stated.license", lit(UNKNOWN_LICENSE)).alias("license"),
        col("path").alias("license_path"),
        col("stated.line").alias("license_line"),
        "stated.similarity",
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(
            isnotnull("stated") & ~(is_rights_reserved & isnotnull("bequest")), "header"
        )
        .when(isnotnull("bequest"), "inherited")
    )
    effective_license = when(origin != "inherited", declared_license).otherwise(
        col("bequest")
    )
    return unpack_rows(
        lookup_join(
            scanned,
            _find_inherited_licenses(scanned, declared_license),
            ["repository", "directory"],
        ),
        license=effective_license["license"],
        license_origin=origin,
        **{
            name: effective_license[name]
            for name in ("license_path", "license_line", "similarity")
        },
    )


def _detect_licenses(
    files: DataFrame, index: TemplateIndex, threshold: float, text: str
) -> Column:
    broadcast_index = share(files.sparkSession, index)
    result_type = pa.struct(
        [("license", pa.string()), ("similarity", pa.float64()), ("line", pa.int32())]
    )

    @arrow_udf("license string, similarity double, line int")
    def detect_license(texts: pa.Array) -> pa.Array:
        chunk_matches = [
            broadcast_index.value.detect(chunk, threshold)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(
            [match for matches in chunk_matches for match in matches], result_type
        )

    return detect_license(text)


def _find_inherited_licenses(scanned: DataFrame, declared_license: Column) -> DataFrame:
    """For each directory with files, return the nearest license file at or above it as `bequest`.

    The join is on directories rather than files, so a directory with many files is a single row.
    """
    join_keys = ["repository", "directory"]
    sort_key = struct(-coalesce("stated.similarity", lit(0)), "path", declared_license)
    license_files = scanned.filter("is_license_file")
    directory_licenses = license_files.groupBy(join_keys).agg(
        min_by(declared_license, sort_key).alias("bequest")
    )
    directories = (
        scanned.select(join_keys)
        .dropna()
        .distinct()
        .withColumnRenamed("directory", "below")
    )
    depth = explode(sequence(lit(0), size("below")))
    ancestors = directories.withColumn("depth", depth).withColumn(
        "directory", F.slice("below", 1, col("depth"))
    )
    return (
        lookup_join(ancestors, directory_licenses, join_keys, "inner")
        .groupBy("repository", col("below").alias("directory"))
        .agg(max_by("bequest", "depth").alias("bequest"))
    )
