"""Test that models give the same predictions after a save/load round trip. All labelled rows are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from curbsight.llm import language_model, pii, quality, url_filter
from curbsight.llm.crf import SpanTagger
from curbsight.llm.gru import NetworkSettings
from curbsight.llm.model_store import load_model, save_model
from curbsight.sources.scratch import scratch_scope
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        (doc_id, f"{generate_text(doc_id, 12)} Ask Mr Kori Tume today.")
        for doc_id in range(12)
    ]
    return make_documents_df(spark, [*texts, (12, None)]).coalesce(1)


def save_and_reload(spark, model, model_dir):
    save_model(spark, model, str(model_dir))
    return load_model(spark, str(model_dir))


def test_language_model_loads_after_scratch_tables_are_dropped(spark, docs, tmp_path):
    settings = NetworkSettings(hidden=4, classes=3, members=4, window=8)
    with scratch_scope(spark):
        model = language_model.train_language_model(docs, settings, broadcast_words=8)
        expected = rows(model.score(docs))
        save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.network.settings == settings
    assert rows(loaded.score(docs)) == [pytest.approx(row) for row in expected]


def test_quality_model_round_trip(spark, docs, tmp_path):
    model = quality.train_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    loaded = save_and_reload(spark, model, tmp_path)
    assert rows(quality.score_quality(docs, loaded)) == rows(
        quality.score_quality(docs, model)
    )


@pytest.mark.parametrize("kinds", [["name"], []], ids=["trained", "without spans"])
def test_span_tagger_round_trip(spark, docs, tmp_path, kinds):
    examples = [
        (
            f"{generate_text(seed + 100, 12)} Ask Mr ",
            generate_text(seed, 2)[:-1].title(),
        )
        for seed in range(30)
    ]
    spans = [
        [(kind, len(prefix), len(prefix + name)) for kind in kinds]
        for prefix, name in examples
    ]
    tagger = SpanTagger.fit(
        [f"{prefix}{name} today." for prefix, name in examples], spans
    )
    masked_rows = rows(
        pii.mask_pii(docs, save_and_reload(spark, tagger, tmp_path)), "doc_id", "text"
    )
    assert masked_rows == rows(pii.mask_pii(docs, tagger), "doc_id", "text")
    assert ("[NAME]" in masked_rows[0][1]) == bool(kinds)


def test_url_model_round_trips_exactly_and_is_not_overwritten(spark, tmp_path):
    model = url_filter.UrlModel([0.1, -2 / 3, 0.0])
    assert save_and_reload(spark, model, tmp_path) == model
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, url_filter.UrlModel([1.0, 1.0]), str(tmp_path))


def test_save_model_rejects_unsupported_types(spark, tmp_path):
    with pytest.raises(TypeError, match="not a text model"):
        save_model(spark, make_df(spark, "n int", []), str(tmp_path))
