"""Jobs that run the text operators on a directory of tables and return one summary row per document or page.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Large outputs are summarised as SHA-256 digests, so that two runs can be
compared cheaply. Call the operators directly to get the full texts, spans, IDs and files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.llm import (
    collocations,
    decontamination,
    language_model,
    licenses,
    line_dedup,
    merkle,
    pii,
    quality,
    sentence_pieces,
    simhash,
    url_filter,
    warc,
    winnowing,
)
from curbsight.llm.columns import in_fold, text_of
from curbsight.llm.piece_model import PieceModel
from curbsight.llm.successors import with_next_document
from curbsight.sources.scratch import new_scratch_path
from curbsight.sources.tables import TableFolder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Each model is evaluated on a held-out fold (a fifth of the documents) that is excluded from training.
QUALITY_FOLD, LANGUAGE_MODEL_FOLD = 0, 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the GRU language model on the documents that are not ``held_out``, then score every document."""
    docs = TableFolder(spark, data_dir).read("documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    scores = language_model.train_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    tables = TableFolder(spark, data_dir)
    return decontamination.find_contamination(
        tables.read("documents"), tables.read("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and the decoded text."""
    return encode_and_decode(
        TableFolder(spark, data_dir).read("documents"), model_path
    ).drop("ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last, and hash the result."""
    deduped_df = line_dedup.dedupe_lines(TableFolder(spark, data_dir).read("documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_of(), 256).alias("kept_sha256")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files, read them back, and resolve each revisit record to its response.

    Without ``archive_dir``, the files go to the shared scratch directory and last for the application's lifetime.
    """
    archive_dir = archive_dir or new_scratch_path(spark)
    warc.write_deduplicated(
        warc.pages_to_captures(TableFolder(spark, data_dir).read("pages")), archive_dir
    )
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the lowest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        TableFolder(spark, data_dir).read("documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document from its labelled neighbours. ``predicted`` is 1 if it meets the quality threshold."""
    scored_df = quality.score_quality(
        TableFolder(spark, data_dir).read("documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(QUALITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of exact license phrase matches and the fuzzy-matched licenses for each document."""
    return licenses.scan_licenses(
        TableFolder(spark, data_dir).read("documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to four words per language by association strength."""
    return collocations.mine_collocations(
        TableFolder(spark, data_dir).read("documents")
    )


def personal_data_report(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Count and list each document's PII, detected by pattern matching and a tagger trained on ``labelled_docs``."""
    pii_df = pii.detect_pii(docs, pii.train_tagger(labelled_docs))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, pii.PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def url_report(
    pages: DataFrame, labelled_urls: DataFrame, rules: Sequence[url_filter.UrlRule] = ()
) -> DataFrame:
    """Classify each page's URL with ``rules``, falling back to a model trained on ``labelled_urls``."""
    classified_df = url_filter.classify_urls(
        pages, url_filter.train_url_model(labelled_urls), rules
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def fingerprint_report(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Compare each document's fingerprint with those of ``edited_text`` and of the next document by ID.

    ``edited_text`` may reference ``text``, ``n_chars`` and ``next_text``. Fingerprints are serialized as
    comma-separated ``hash:position`` pairs, with the hash in hexadecimal.
    """
    pairs = with_next_document(docs, winnowing.with_fingerprint).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    serialize_sql = "array_join(transform({0}, mark -> concat(hex(mark.hash), ':', mark.position)), ',') AS {0}"
    return winnowing.with_fingerprint(
        pairs.withColumn("edited", edited_text), "edited", "edited_fingerprint"
    ).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.expr(serialize_sql.format("fingerprint")),
        F.expr(serialize_sql.format("edited_fingerprint")),
        winnowing.jaccard_similarity(
            F.col("fingerprint"), F.col("edited_fingerprint")
        ).alias("near_edited"),
        winnowing.jaccard_similarity(
            F.col("fingerprint"), F.col("next_fingerprint")
        ).alias("near_next"),
    )


def verification_report(
    original_docs: DataFrame, docs_to_verify: DataFrame
) -> DataFrame:
    """Build a Merkle manifest of ``original_docs`` and verify each copy by recomputing the root from its proof."""
    return (
        merkle.build_manifest(original_docs)
        .verify(docs_to_verify)
        .selectExpr(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "sha2(concat_ws('', path.sibling), 256) AS proof_sha256",
            "new_root AS folded_root",
            "verified",
        )
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    tables = TableFolder(spark, data_dir)
    return quality.train_quality_model(
        tables.read("documents"), tables.read("labels").where(~in_fold(QUALITY_FOLD))
    )


def default_piece_model() -> Path:
    """Return the path to ``PIECE_MODEL_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, digests of the token IDs and decoded text, and packed ``ids``.

    ``model_path`` defaults to :func:`default_piece_model`.
    """
    model = PieceModel.load(model_path or default_piece_model())
    return sentence_pieces.round_trip(docs, model, packed=True).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )
