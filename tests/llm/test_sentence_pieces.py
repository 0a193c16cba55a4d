"""Test backtracking BPE against standard BPE merging, and encoding and decoding against the sentencepiece library."""

import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from curbsight.llm import jobs
from curbsight.llm.backtracking import (
    SMALL_BATCH_WORDS,
    PAIR_CACHE_SLOTS,
    BpeSegmenter,
    merge,
)
from curbsight.llm.piece_model import PieceModel
from curbsight.llm.sentence_pieces import Decoder, Encoder, decode, encode, round_trip
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    sentencepiece_model_path,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(sentencepiece_model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=sentencepiece_model_path(), add_bos=True, add_eos=True
    )


@pytest.mark.parametrize(
    "few_words",
    [0, 2, SMALL_BATCH_WORDS],
    ids=["together", "handed over", "one at a time"],
)
@pytest.mark.parametrize(
    "pair_slots", [PAIR_CACHE_SLOTS, 3], ids=["roomy cache", "colliding cache"]
)
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 4), max_size=25
    ),
    st.lists(st.text("abc", min_size=1, max_size=30), min_size=1, max_size=8),
)
def test_backtracking_matches_bpe_merge_for_any_vocabulary_with_ties(
    pair_slots, few_words, multi_char_scores, words
):
    scores = dict.fromkeys("abc", 0) | multi_char_scores
    segmenter = BpeSegmenter(scores, pair_slots, few_words)
    piece_ids, _ = segmenter.split("".join(f"{word} " for word in words))
    assert [segmenter.pieces[piece_id] for piece_id in piece_ids] == [
        piece for word in words for piece in merge(word, scores)
    ]


def test_encoder_matches_sentencepiece_on_random_texts(model, library):
    rng = random.Random(0)
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "\0",
        "<s>",
        "<0x41>",
        "𠀀",
        "\u0301",
        "\ufffd",
        "====",
        "aaaa",
    ]
    texts = [" " * length + suffix for length in range(70) for suffix in ("", "a")]
    texts += [
        "".join(rng.choice(rng.choice([model.pieces, edge_cases])) for _ in range(30))
        for _ in range(2000)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(30)) for _ in range(200)
    ]
    assert Encoder(model).encode(
        pa.array(texts + model.pieces)
    ).to_pylist() == library.encode(texts + model.pieces)


def test_long_words_avoid_one_vectorized_call_per_piece(model, library, monkeypatch):
    def spy_compatible(
        segmenter, prev_pieces, pieces, original=BpeSegmenter._compatible
    ):
        batch_sizes.append(len(pieces))
        return original(segmenter, prev_pieces, pieces)

    rng, batch_sizes = random.Random(3), []
    texts = [
        "ab" * 50_000,
        "".join(rng.choices("acgt𠀀", k=50_000)),
        " ".join(f"word{n}x" for n in range(500)),
    ]
    monkeypatch.setattr(BpeSegmenter, "_compatible", spy_compatible)
    assert Encoder(model).encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert len(batch_sizes) < 100


def test_decoder_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(1)
    space_id = model.pieces.index("▁")
    id_pools = [
        range(3),
        range(3, 259),
        range(len(model.pieces)),
        [space_id, 259, 3 + ord(" ")],
    ]
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(9))]
        for _ in range(5000)
    ]
    decoded = Decoder(model).decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_sequences
    ]


def test_round_trip_job_digests_match_sentencepiece(
    spark, small_sample, tmp_path, library
):
    docs = [
        *read_sample_rows(small_sample, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
    ]

    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    result_df = jobs.sentence_piece_round_trip(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert rows(result_df) == sort_rows(build_expected_row(*doc) for doc in docs)


def test_encode_and_decode_id_arrays_handle_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, [(1, " Hello,  𠀀\n"), (2, None)])
    round_trip_df = decode(encode(docs_df, model), model)
    assert rows(round_trip_df, "doc_id", "decoded", "score") == [
        (1, " Hello,  𠀀\n", "mine"),
        (2, "", "mine"),
    ]
    edge_case_ids_df = make_df(
        spark,
        "n int, ids array<bigint>",
        [(1, None), (2, []), (3, [None, 264, -1, 32000])],
    )
    assert rows(decode(edge_case_ids_df, model), "n", "decoded") == [
        (1, ""),
        (2, ""),
        (3, "a ⁇  ⁇ "),
    ]
    assert decode(encode(make_documents_df(spark, []), model), model).isEmpty()


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_matches_encode_then_decode_with_single_udf_stage(
    spark, model, packed, capsys
):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS).selectExpr("*", "0 AS decoded")
    round_trip_df = round_trip(docs_df, model, packed)
    round_trip_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert (
        round_trip_df.collect()
        == decode(encode(docs_df, model, packed), model).collect()
    )
    assert round_trip(make_documents_df(spark, []), model, packed).isEmpty()


def test_load_rejects_non_bpe_model(tmp_path):
    # Append a TrainerSpec protobuf message that sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        Path(sentencepiece_model_path()).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(tmp_path / "other.model")
