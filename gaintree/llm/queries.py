"""Queries that apply the corpus operators to a directory of Parquet tables.

``documents``
    ``(doc_id, text, lang, source, n_chars)``.
``labels``
    ``(doc_id, quality)`` for a subset of documents; 1 is good and 0 is bad.
``embeddings``
    ``(vec_id, embedding)``.

The classifiers are never trained on the 20% holdout set (see :func:`held_out`), so it can be used
for unbiased evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gaintree.llm import (
    bpe,
    embedding_dedup,
    kd_search,
    language,
    minhash,
    mixing,
    quality,
)
from gaintree.llm.secret_samples import training_samples
from gaintree.llm.secret_scan import PATTERN_KINDS, fit_secret_model, scan_secrets
from gaintree.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
"""Mixing weights, assigned round-robin to the sources in name order."""

TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out() -> Column:
    """Return a predicate that is true if ``doc_id`` is in the 20% holdout set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the tokenizer vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary(os.path.join(directory, TOKENIZER_FILE))


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit a quality model on ``docs``, excluding labels in the holdout set."""
    return quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document without exposing their values.

    Returns the match count per pattern, a digest of those matches' spans, all secret spans as
    ``kind:start:end``, and the number of secrets detected only by the Markov models.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    pattern_spans = filter_by_kind(*PATTERN_KINDS)
    return scan_secrets(docs, fit_secret_model(training_samples(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(pattern_spans)).cast("long").alias("n_random"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product."""
    quantized = kd_search.quantize(col("embedding"), 64)
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return kd_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text and flag ambiguous predictions."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the fraction of its text in good lines, and count its bad lines."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, build_quality_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix capped at three epochs."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, load_vocabulary(tokenizer_dir), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings into connected components, linking pairs with cosine similarity >= 0.9."""
    return embedding_dedup.dedup_embeddings(read_table(spark, data_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 75% five-word shingle similarity."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
