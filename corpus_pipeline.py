"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
written to Parquet before the next stage reads it. ``sf_dir`` is the directory of the corpus tables;
see :mod:`gaintree.llm.queries`. Stages ignore extra columns and return no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--resume]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, when

from gaintree.cluster import new_staging_path
from gaintree.llm import bpe, minhash, mixing, quality, queries, secret_scan
from gaintree.llm.secret_samples import training_samples
from gaintree.session import session_builder
from gaintree.sources.folders import scratch_scope, list_subfolders
from gaintree.sources.tables import (
    get_latest_version,
    next_version,
    read_table,
    write_table,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality model, including null and blank texts."""
    scored = quality.score_quality(
        docs, queries.build_quality_model(spark, docs, sf_dir)
    )
    return scored.where("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (the lowest ID) per near-duplicate group. Texts with no words are all kept."""
    return minhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets. No rows are dropped, and documents without secrets are unchanged."""
    model = secret_scan.fit_secret_model(training_samples(docs))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    redacted = secret_scan.redact_secrets(docs, model)
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    A document appears once per epoch that samples it; documents with no words are never sampled.
    Null is treated as a separate source.
    """
    mixed = mixing.apply_mix(mixing.plan_mix(docs, queries.SOURCE_WEIGHTS))
    n_chars = expr("if(taken < (epoch + 1) * size, length(text), n_chars)")
    return mixed.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs and flag whether it round-trips. Null is treated as empty."""
    encoded = bpe.encode(docs, queries.load_vocabulary(), round_trip=True)
    round_trip = expr("decoded = coalesce(text, '') AS round_trip")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", round_trip
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("bpe", encode_documents),
]


def run(
    spark: SparkSession, sf_dir: str, out: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is written to ``<out>/<stage>/<number>-attempt``. ``out`` holds a single run and
    defaults to a new path under the cluster's shared directory. With ``resume``, an interrupted run
    over the same tables continues after its last completed stage; otherwise an output directory
    that is already in use raises ``ValueError``.
    """
    out = out or new_staging_path(spark, "corpus")
    if list_subfolders(spark, out) and not resume:
        raise ValueError(f"{out!r} is in use; resume its run or name a new folder")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if completed_path := get_latest_version(spark, f"{out}/{name}"):
            docs = spark.read.parquet(completed_path)
            continue
        with scratch_scope():
            attempt_path = next_version(spark, f"{out}/{name}", "attempt")
            docs = write_table(stage(spark, docs, sf_dir), attempt_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="finish the run in that folder"
    )
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.tables, args.output, args.resume)
    for name, _ in STAGES:
        print(get_latest_version(spark, f"{args.output}/{name}"))


if __name__ == "__main__":
    main()
