"""Test that each pipeline stage removes only the test data it is meant to filter out."""

import struct
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from curbsight.llm import decontamination, jobs
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sentencepiece_model_path,
    generate_text,
    write_corpus,
)
from tests.support import rows, values

FOOTER = generate_text(1000, 60)
QUESTION = generate_text(1001, 20)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)}
# Synthetic low-quality examples: deliberately corrupted text.
JUNK_DOCS = {
    doc_id: generate_text(doc_id).replace(" ", "$$$ ") for doc_id in range(100, 115)
}
DOCS_WITH_FOOTER = {
    doc_id: f"{generate_text(doc_id)}\n{FOOTER}" for doc_id in range(200, 205)
}
DUPLICATE_DOCS = {
    300: generate_text(300, 2000),
    301: generate_text(300, 2000),
    302: generate_text(300, 2000) + " Baba.",
}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400)} {QUESTION.lower()} {generate_text(401)}"
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = (
        CLEAN_DOCS | JUNK_DOCS | DOCS_WITH_FOOTER | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "xx", "made up", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS))
            for doc_id in [*range(20), *range(100, 112)]
        ],
        benchmark=[(1, QUESTION)],
    )


def test_pipeline_keeps_and_encodes_clean_text(spark, folder):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=sentencepiece_model_path()
    )
    encoded = rows(corpus_pipeline.run(spark, folder), "doc_id", "n_tokens", "ids")
    decoded = [
        (doc_id, reference_tokenizer.decode(list(struct.unpack(f"<{n_tokens}I", ids))))
        for doc_id, n_tokens, ids in encoded
    ]
    docs_without_footer = {doc_id: generate_text(doc_id) for doc_id in range(200, 204)}
    assert decoded == sorted(
        (
            CLEAN_DOCS
            | docs_without_footer
            | {204: DOCS_WITH_FOOTER[204], 300: DUPLICATE_DOCS[300]}
        ).items()
    )


def test_interrupted_run_resumes_and_new_vocabulary_reruns_only_encoding(
    spark, folder, tmp_path, monkeypatch
):
    store = TableFolder(spark, tmp_path / "work")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def get_completed_stages():
        return [version.stage for version in reversed(store.versions())]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(decontamination, "drop_contaminated", raise_interrupted)
        corpus_pipeline.run(spark, folder, store.path)
    assert get_completed_stages() == stage_names[:3]
    assert values(corpus_pipeline.run(spark, folder, store.path), "doc_id") == [
        *CLEAN_DOCS,
        *DOCS_WITH_FOOTER,
        300,
    ]
    assert get_completed_stages() == stage_names

    # Append a protobuf field that parsers ignore, so the file changes but the model does not.
    (tmp_path / jobs.PIECE_MODEL_FILE).write_bytes(
        Path(sentencepiece_model_path()).read_bytes() + b"\x78\x01"
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    corpus_pipeline.run(spark, folder, store.path)
    assert get_completed_stages() == [*stage_names, stage_names[-1]]


def test_stages_handle_edge_case_rows_and_preserve_clashing_columns(spark, folder):
    input_df = make_documents_df(
        spark, [*EDGE_CASE_DOCS, *DOCS_WITH_FOOTER.items()]
    ).selectExpr("*", "-1L AS n_chars")
    docs_df, row_counts = input_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert set(
            rows(docs_df, "score", "n_lines", "n_words", "fingerprint", "`a.b`")
        ) == {("mine",) * 5}
        row_counts.append(docs_df.count())
    # Deduplication drops three of the four texts with no words, plus one duplicate row.
    assert row_counts == [18, 18, 14, 14]
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    assert values(corpus_pipeline.encode(spark, docs_df, folder), "doc_id") == values(
        docs_df, "doc_id"
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
