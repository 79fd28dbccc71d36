"""Queries that run the training-data operators with standard settings on the tables in a data directory.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, toxic) and `embeddings` (vec_id, embedding). Vocabulary
files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from starledger.llm import quality
from starledger.llm.columns import text_digest
from starledger.llm.licenses import scan_licenses
from starledger.llm.minhash import SimilarityConfig
from starledger.llm.near_duplicates import find_near_duplicates
from starledger.llm.packing import pack_documents
from starledger.llm.secret_scan import BASE_RULES, BlobLedger
from starledger.llm.token_files import read_token_files, write_token_files
from starledger.llm.token_ids import TextEncoder
from starledger.llm.top_k import quantize, find_top_k
from starledger.llm.toxicity import ToxicityModel, train_toxicity
from starledger.llm.unigram import UnigramModel, encode_documents
from starledger.operators.joins import skew_aware_join
from starledger.sources.inputs import input_path
from starledger.sources.scratch import new_scratch_path, set_aside

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

NUM_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 100


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license each document matches as a whole, and a comma-separated list of all licenses it contains."""
    licenses = scan_licenses(documents(spark, data_dir))
    return licenses.withColumn("license_ids", array_join("license_ids", ","))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored quality ledger entry, with the results of the base and standard policies."""
    ledger = set_aside(quality.build_ledger(documents(spark, data_dir)))
    results = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failure_bits"))
    )
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(input_path(data_dir, "embeddings")).withColumn(
        "vector", quantize("embedding")
    )
    return find_top_k(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = build_toxicity_model(spark, data_dir).classify(documents(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences, with a checksum of its token ids."""
    return with_checksums(
        build_packed_pieces(documents(spark, data_dir), tokenizer_dir)
    ).drop("ids")


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, then read it back and return per-document metadata and checksums."""
    target = target or new_scratch_path(spark, "tokens")
    encoder = TextEncoder.from_file(
        spark, resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    write_token_files(documents(spark, data_dir), encoder, target)
    return (
        read_token_files(spark, target)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_root: str | None = None
) -> DataFrame:
    """Return each document's secrets as kind:start:end spans, with counts and a digest of the base-rule matches.

    Pass the `ledger_root` of a previous run to scan incrementally, covering only new texts and changed rules.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = BlobLedger(spark, ledger_root or new_scratch_path(spark, "blobs"))
    return ledger.scan(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, and whether they round-trip to the original text."""
    model = UnigramModel.from_file(
        spark, resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return encode_documents(documents(spark, data_dir), model)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier. Toxic labels are the positive examples; other labels only inform the class prior.

    The prior is computed over distinct texts, because the classifier trains on deduplicated texts.
    """
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(input_path(data_dir, "labels")).filter(~_is_held_out())
    any_toxic = F.max("toxic").alias("toxic")
    digests = docs.select("doc_id", text_digest("text").alias("digest"))
    labeled_digests = skew_aware_join(
        digests, labels.groupBy("doc_id").agg(any_toxic), "doc_id"
    )
    prior = (
        labeled_digests.groupBy("digest").agg(any_toxic).agg(avg("toxic")).first()[0]
    )
    return train_toxicity(docs, labels.filter("toxic = 1"), prior or 0.0)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with the byte-level vocabulary and pack them into sequences."""
    encoder = TextEncoder.from_file(
        docs.sparkSession, resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return pack_documents(docs, encoder)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a vocabulary file. A directory without a URI scheme is treated as local to the driver."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass tokenizer_dir or set TOKENIZER_DIR to the folder with the vocabulary files"
        )
    return (
        f"{directory}/{name}"
        if ":/" in directory
        else f"file:{Path(directory, name).absolute()}"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
