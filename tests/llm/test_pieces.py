from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from footfall.llm import plans
from footfall.llm.pieces import Encoder, decode_pieces, encode_pieces, read_model
from tests.llm.support import (
    collect_as_dict,
    documents,
    generate_words,
    records,
    table,
    text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = ["", " ", "  two  gaps   ", "\n", "a\r\n\tb \r\n"]
EDGE_CASE_TEXTS += ["\0", "ﬁ 梦 😀 \U000e0041", "<s></s><0x41>"]


@pytest.fixture(scope="module")
def model():
    return read_model()


def generate_random_texts(count):
    rng = Random(0)
    fragments = [
        *"aeinst  .=-\n\r▁é梦𓀀",
        "the",
        "ing",
        "tion",
        "    ",
        "====",
        "international",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def test_bpe_ids_match_sentencepiece(model):
    texts = EDGE_CASE_TEXTS + generate_random_texts(3000)
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert Encoder(model).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_path_scores_match_sentencepiece(model, byte_fallback):
    # Reuse the vocabulary with synthetic log probabilities that sum exactly in float32.
    proto = ModelProto.FromString(model)
    rng = Random(1)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    proto.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    for piece in proto.pieces:
        piece.score = -rng.randint(1024, 12_000) / 1024
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    unigram_model = proto.SerializeToString()
    texts = EDGE_CASE_TEXTS + generate_random_texts(1000)
    processor = SentencePieceProcessor(model_proto=unigram_model)
    encoded = Encoder(unigram_model).encode(pa.array(texts)).to_pylist()
    for ids, expected in zip(encoded, processor.encode(texts)):
        assert processor.decode(ids) == processor.decode(expected)
        assert sum(map(processor.get_score, ids)) == sum(
            map(processor.get_score, expected)
        )


def test_shared_prefix_is_scored_once(model):
    encoder, calls = Encoder(model), []
    original_step = encoder._bpe_step
    encoder._bpe_step = lambda *args: calls.append(1) or original_step(*args)
    encoder.encode(pa.array(["walking walk walked walk"]))
    encoder.encode(pa.array(["walked", "walking"]))
    assert len(calls) == len(" walk" + "ed" + "ing")


def test_rejects_model_with_pieces_crossing_word_boundaries(model):
    proto = ModelProto.FromString(model)
    proto.pieces.add(piece="▁of▁the")
    with pytest.raises(ValueError, match="within words"):
        Encoder(proto.SerializeToString())


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        text(generate_words(0, 100_000)),
        "".join(generate_words(1, 60_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, content) for content in texts])
    )
    encoded_df = encode_pieces(docs, model)
    assert encoded_df.columns == docs.columns
    rows = records(encoded_df.withColumn("back", decode_pieces("ids", model)))
    assert len(rows) == len(texts) and all(row["back"] == row["text"] for row in rows)
    assert [row["ids"] for row in rows if row["text"] == ""] == [[]]
    assert records(encode_pieces(documents(spark, []), model)) == []


def test_invalid_ids_decode_to_unknown_token(spark, model):
    ids_df = table(spark, "ids array<int>", [([1, -5, None, 99_999, 258, 2],)])
    assert ids_df.select(decode_pieces("ids", model)).first()[0] == " ⁇ " * 3 + "\ufffd"


def test_plan_token_ids_match_sentencepiece(spark, sample_dir, model):
    texts = collect_as_dict(
        plans.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = SentencePieceProcessor(model_proto=model).encode(list(texts.values()))
    rows = records(plans.tokenize_documents(spark, sample_dir))
    assert {row["doc_id"]: row["ids"] for row in rows} == dict(zip(texts, expected))
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in rows
    )
