"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and encode.

    spark-submit --py-files curbsight.zip --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUT

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage treats null
text as empty, processes text of any length without truncation, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.llm import decontamination, jobs, line_dedup, quality, simhash
from curbsight.session import build_session
from curbsight.sources.scratch import new_scratch_path
from curbsight.sources.tables import TableFolder, input_token


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest-neighbour quality score is below the threshold.

    The model is trained on the ``documents`` and ``labels`` tables in ``sf_dir``. The score depends only on the
    text, so duplicate rows are kept or dropped together. A score equal to the threshold passes, and empty text
    is scored as the mean label.
    """
    return quality.filter_by_quality_score(docs, jobs.quality_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the one with the highest ID.

    All rows are retained, even if their text becomes empty, and ``n_chars`` is recomputed. Null text stays
    null. Rows with the same ID, or with a null ID, count as one document.
    """
    deduped = line_dedup.dedupe_lines(docs, with_counts=False)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHashes connected by Hamming distance <= 3.

    Exact duplicates are reduced to one row, as are all empty texts. Null IDs sort last.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full.

    Matching depends only on the text, so duplicate rows are kept or dropped together and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, TableFolder(spark, sf_dir).read("benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its ``doc_id``, packed SentencePiece ``ids`` and round-trip digests.

    Empty text produces only the BOS and EOS tokens. All other columns are dropped.
    """
    return jobs.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Checkpoints are stored in ``work_dir`` by stage name, so an interrupted run resumes after its last completed
    stage. Changing the input tables invalidates every stage; changing the vocabulary reruns only the encoding.
    Without ``work_dir``, checkpoints last for the lifetime of the application. A stage's temporary tables are
    deleted as soon as it ends.
    """
    tables = TableFolder(spark, sf_dir)
    checkpoints = TableFolder(spark, work_dir or new_scratch_path(spark))
    docs = tables.read("documents")
    input_fingerprint = input_token(
        [docs, tables.read("labels"), tables.read("benchmark")]
    )
    vocab_hash = hashlib.sha256(jobs.default_piece_model().read_bytes()).hexdigest()[
        :16
    ]
    for name, stage in STAGES:
        token = input_fingerprint + vocab_hash if stage is encode else input_fingerprint
        docs = checkpoints.run_stage(
            name, token, lambda: {name: stage(spark, docs, sf_dir)}
        ).read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work-dir", help="keeps each stage's result, so that a stopped run can go on"
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.tables, args.work_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
