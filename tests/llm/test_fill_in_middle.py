import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from tests.llm.support import (
    extra_columns_preserved,
    final_plan,
    random_text,
    run_reference_query,
    table,
    with_extra_columns,
)
from tidelog.llm import jobs
from tidelog.llm.fill_in_middle import (
    InfillConfig,
    fill_in_contexts,
    fill_in_middle,
    find_contexts,
    find_cuts,
    restore_text,
)

UNIT_PATTERNS = {
    "token": r"[A-Za-z]+|[^A-Za-z]",
    "character": r"[\s\S]",
    "line": r"[^\n]*\n|[^\n]+",
}

# Characters adjacent to the ASCII letter ranges, and characters whose UTF-8 continuation bytes
# differ from those ASCII bytes only in the high bit.
TRICKY_TEXT = st.text(
    st.sampled_from("aAzZ@[`{ \n\t\x0b\x00\x7fÁáÚú\u008aࠀ漢😀")
    | st.characters(codec="utf-8")
)


def pieces(text, draws, unit):
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    return len(units), *map("".join, (units[:start], units[start:end], units[end:]))


def reference_fill_in_middle(key, text, config):
    digest = sha256(f"{config.seed}:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    num_units, prefix, middle, suffix = pieces(text, draws[:2], config.unit)
    is_ineligible = not text or any(sentinel in text for sentinel in config.sentinels)
    if is_ineligible or draws[2] % 100 >= config.percent:
        return num_units, "plain", None, None, text or ""
    parts = dict(
        zip("psm", map(str.__add__, config.sentinels, (prefix, suffix, middle)))
    )
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    return num_units, form, len(prefix), len(middle), "".join(map(parts.get, form))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.none() | TRICKY_TEXT, *[st.integers(0, 2**32 - 1)] * 2), min_size=1
    ),
    st.sampled_from(sorted(UNIT_PATTERNS)),
)
def test_split_points_match_regex_reference(rows, unit):
    texts = pa.array(["sliced off", *[row[0] for row in rows]], pa.string())[1:]
    actual = find_cuts(texts, np.array([row[1:] for row in rows]).T, unit).to_pylist()
    for (text, *draws), split in zip(rows, actual, strict=True):
        num_units, prefix, middle, _ = pieces(text, draws, unit)
        lengths = len(prefix.encode()), len(middle.encode()), len(prefix), len(middle)
        assert tuple(split.values()) == (num_units, *lengths)


@pytest.mark.parametrize(
    "infilling",
    [
        InfillConfig(),
        InfillConfig("line", 100, 50, 7, ("⟨p⟩", "⟨suf⟩", "⟨m⟩")),
        InfillConfig("character"),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, infilling):
    texts = [
        None,
        "",
        "a",
        "é",
        "<",
        "<P",
        "S>",
        "a<M>b",
        "⟨suf⟩",
        "one\ntwo\n",
        "😀漢x" * 9,
    ]
    rows = [(key, texts[key % len(texts)]) for key in range(220)]
    rows += [
        (None, "no key"),
        (5, "again"),
        (5, "again"),
        (-1, random_text(1, 300_000)),
    ]
    result = fill_in_middle(
        with_extra_columns(table(spark, rows), "form", "whole", "cut"), infilling
    )
    restored = restore_text(col("output"), col("form"), infilling)
    output_rows = result.withColumn("restored", restored).collect()

    assert len(output_rows) == len(rows) and {row.form for row in output_rows} == {
        "plain",
        "psm",
        "spm",
    }
    assert any(row.middle_chars == 0 for row in output_rows)
    for row in output_rows:
        actual = row.units, row.form, row.prefix_chars, row.middle_chars, row.output
        assert actual == reference_fill_in_middle(row.doc_id, row.text, infilling)
        assert (
            row.restored == (row.text or "")
            and extra_columns_preserved(row)
            and row.cut == "cut"
        )


def reference_contexts(text, unit, max_units):
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    num_contexts = max(ceil(len(units) / max_units), 1)
    boundaries = [i * len(units) // num_contexts for i in range(num_contexts + 1)]
    return ["".join(units[start:end]) for start, end in pairwise(boundaries)]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | TRICKY_TEXT, min_size=1),
    st.sampled_from(sorted(UNIT_PATTERNS)),
    st.integers(1, 9),
)
def test_contexts_respect_max_size_and_concatenate_to_original_text(
    texts, unit, max_units
):
    actual = find_contexts(
        pa.array(["sliced off", *texts], pa.string())[1:], unit, max_units
    )
    for text, contexts in zip(
        texts, actual.cast(pa.list_(pa.string())).to_pylist(), strict=True
    ):
        assert contexts == reference_contexts(text, unit, max_units) and "".join(
            contexts
        ) == (text or "")
        assert all(
            len(re.findall(UNIT_PATTERNS[unit], context)) <= max_units
            for context in contexts
        )


def test_contexts_of_edge_case_rows_are_transformed_independently(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "short é"),
        (3, "short é"),
        (None, random_text(1, 45)),
    ]
    rows += [(4, "<M>" + random_text(2, 200)), (5, random_text(3, 100_000))]
    expected = Counter()
    for key, text in rows:
        for index, context in enumerate(reference_contexts(text, "token", 30)):
            context_key = "/".join(
                str(part) for part in (key, index or None) if part is not None
            )
            expected[
                key,
                index,
                context,
                *reference_fill_in_middle(context_key, context, InfillConfig()),
            ] += 1

    docs = with_extra_columns(table(spark, rows), "context", "pos", "col", "runs")
    result = fill_in_contexts(docs, 30)
    output_rows = result.collect()
    infill_columns = ["units", "form", "prefix_chars", "middle_chars", "output"]
    columns = ["doc_id", "context", "text", *infill_columns]
    assert (
        Counter(tuple(row[name] for name in columns) for row in output_rows) == expected
    )
    assert all(extra_columns_preserved(row) and row.pos == "pos" for row in output_rows)
    assert (
        "Exchange" not in final_plan(result)
        and fill_in_contexts(docs.limit(0), 30).isEmpty()
    )


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic, deliberately invalid UTF-8.
    invalid_utf8 = unhex(lit("80bf61c3ff62e282")).cast("string")
    docs = spark.range(40).select(col("id").alias("doc_id"), invalid_utf8.alias("text"))
    result = fill_in_middle(docs)
    assert "Exchange" not in final_plan(result)
    assert (
        result.filter(restore_text(col("output"), col("form")) == invalid_utf8).count()
        == 40
    )


def test_empty_input_returns_empty_output(spark):
    assert fill_in_middle(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "b", "c"), ("|p|", "<s>", "<m>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillConfig(sentinels=sentinels)


def test_job_matches_reference_query(spark, sample_dir):
    actual = sorted(map(tuple, jobs.rearrange_documents(spark, sample_dir).collect()))
    assert actual == run_reference_query("rearrange_documents", sample_dir)
