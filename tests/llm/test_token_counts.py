from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.support import (
    extra_columns_preserved,
    random_text,
    table,
    tokenizer_path,
    with_extra_columns,
)
from tidelog.llm import jobs
from tidelog.llm.token_counts import UnigramCounter, count_tokens

FRAGMENTS = [*"ab e  ti.\n1▁é☃𝔘語", "the", "ing", "tion", "...", "   "]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def counter():
    return UnigramCounter.from_file(tokenizer_path(jobs.UNIGRAM_VOCABULARY))


@pytest.fixture(scope="module")
def library_count(counter):
    model = SentencePieceProcessor(model_proto=counter.model)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    tokenizer = Tokenizer(Unigram(pieces, model.unk_id(), byte_fallback=True))
    return lambda text: len(tokenizer.encode(model.normalize(text or "")))


@pytest.fixture(scope="module", params=["bytes", "no bytes", "pieces across spaces"])
def tied_model(request):
    """Return a counter and reference tokenizer with random scores of -1, -2 or -3, so most segmentations tie."""
    model = ModelProto.FromString(
        Path(tokenizer_path(jobs.UNIGRAM_VOCABULARY)).read_bytes()
    )
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    if request.param == "no bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if request.param == "pieces across spaces":
        model.pieces.add(piece="e▁t")
    rng = Random(1)
    for piece in model.pieces:
        piece.score = -rng.randint(1, 3)
    serialized = model.SerializeToString()
    return UnigramCounter(serialized), SentencePieceProcessor(model_proto=serialized)


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(tied_model, text):
    counter, reference_tokenizer = tied_model
    assert counter.count(text) == len(reference_tokenizer.encode(text))


@settings(max_examples=300, deadline=None)
@given(text=TEXTS | st.text(st.characters(codec="utf-8", exclude_characters="<")))
def test_counts_match_unigram_tokenizer(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_control_tokens_are_treated_as_plain_text(counter):
    assert counter.count("a</s>") > 2


def test_counts_tokens_for_edge_case_rows(spark, counter, library_count):
    texts = [None, "", " ", "tie tie", "tie tie", random_text(1, 40_000), "x" * 50_000]
    docs = with_extra_columns(
        table(spark, [(None, text) for text in texts]), "n_tokens"
    )
    rows = count_tokens(docs, counter).collect()
    assert [row.n_tokens for row in rows] == [library_count(text) for text in texts]
    assert rows[0].n_tokens == 0 and extra_columns_preserved(rows[0])
    assert count_tokens(docs.limit(0), counter).collect() == []


def test_job_counts_tokens_for_every_document(spark, sample_dir, library_count):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    token_counts = dict(jobs.count_document_tokens(spark, sample_dir).collect())
    assert token_counts == {doc.doc_id: library_count(doc.text) for doc in docs}
