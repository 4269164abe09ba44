from hashlib import sha256
from itertools import chain, islice, product, repeat
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    extra_columns_preserved,
    final_plan,
    random_text,
    table,
    tokenizer_path,
    with_extra_columns,
)
from tidelog.llm import jobs
from tidelog.llm.bpe import (
    ByteBpe,
    decode,
    encode,
    encode_and_decode,
    sufficient_lookahead,
)

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *"as'ltrev1 \n\t!<|é語😀\x1c\x85\xa0՘\U00011de0",
    *["'ll", "'re", "  ", SPECIAL_TOKEN, SPECIAL_TOKEN[:7], SPECIAL_TOKEN[7:]],
    *[unit * 140 for unit in ("a", " ", "'", "-", "7", "語", "the", "\n")],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(tokenizer_path(jobs.BPE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(jobs.BPE_VOCABULARY))


def cut(sequence, size):
    return [sequence[start : start + size] for start in range(0, len(sequence), size)]


@settings(max_examples=1500, deadline=None)
@given(text=TEXTS, size=st.sampled_from([1, 2, 3, 7, 50, 141, 10_000]))
def test_encode_matches_reference_tokenizer_for_any_chunk_size(
    bpe, library, text, size
):
    ids = list(chain.from_iterable(bpe.encode(cut(text, size))))
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert "".join(bpe.decode(cut(ids, size))) == text


@settings(max_examples=300, deadline=None)
@given(
    ids=st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)),
    size=st.integers(1, 4),
)
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(bpe, library, ids, size):
    assert "".join(bpe.decode(cut(ids, size))) == library.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("run", ["ab", " ", "=", "1234", "語"])
def test_streams_infinite_word_with_bounded_buffering(bpe, run):
    emitted = "".join(bpe.decode(islice(bpe.encode(repeat(run * 10)), 500)))
    assert 0 <= len(run) * 5_000 - len(emitted) < 3 * bpe.lookahead


def reference_bpe_merge(data, merges):
    tokens = [bytes([byte]) for byte in data]
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


def test_chained_merges_require_full_lookahead():
    merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert (
        reference_bpe_merge(b"abcd", merges)[0]
        != reference_bpe_merge(b"abcde", merges)[0]
    )
    assert sufficient_lookahead(merges) == 4
    assert sufficient_lookahead(merges[::-1]) == 1


@pytest.mark.parametrize("seed", range(25))
def test_tokens_before_lookahead_window_are_stable_for_any_suffix(seed):
    rng = Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 7:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 4:
            merges.append((left, right))
            tokens.append(left + right)
    for _ in range(15):
        prefix = bytes(rng.choices(b"abc", k=24))
        stable = reference_bpe_merge(prefix, merges)
        while stable and len(b"".join(stable)) > len(prefix) - sufficient_lookahead(
            merges
        ):
            stable.pop()
        for suffix in product(b"abc", repeat=3):
            assert (
                reference_bpe_merge(prefix + bytes(suffix), merges)[: len(stable)]
                == stable
            )


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError):
        ByteBpe.from_file(tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, bpe, library):
    texts = [
        None,
        "",
        "same",
        "same",
        random_text(1, 40_000),
        "ab" * 40_000,
        f"a{SPECIAL_TOKEN} b",
    ]
    docs = with_extra_columns(
        table(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = decode(encode(docs, bpe), bpe)
    rows = result.collect()
    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert (
        extra_columns_preserved(rows[0]) and final_plan(result).count("bpe_encode") == 1
    )
    assert encode_and_decode(docs, bpe).collect() == rows
    assert decode(encode(docs.limit(0), bpe), bpe).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, bpe):
    tokens_df = table(
        spark, [(None,), ([64, None, -7, 99_999, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(tokens_df, bpe).collect()] == ["", "ab"]


def test_job_digests_match_reference_tokenizer(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc.text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc.doc_id,
            len(ids),
            *[sha256(text.encode()).hexdigest() for text in texts],
        )

    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    result = jobs.tokenize_documents(spark, sample_dir)
    assert sorted(result.collect()) == sorted(map(build_expected_row, docs))
    assert final_plan(result).count("bpe_round_trip") == 1
