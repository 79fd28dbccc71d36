"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result is materialized
to shared storage before the next stage starts, so losing an executor recomputes at most part of one stage. All stages
except the last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starledger.llm import queries
from starledger.llm.near_duplicates import drop_near_duplicates
from starledger.llm.quality import filter_by_policy
from starledger.llm.secret_scan import BlobLedger
from starledger.sources.scratch import Workspace, new_scratch_path, set_aside


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts.

    Each row is evaluated on its own text only.
    """
    return filter_by_policy(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the classifier built for the corpus in `sf_dir`.

    Null texts, empty texts and duplicates are retained.
    """
    return queries.build_toxicity_model(spark, sf_dir).keep_harmless(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (5-word shingles, similarity >= 0.8).

    Identical rows collapse to one. Texts with no words never match as near-duplicates, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` on affected rows. No rows are dropped; rows without secrets are unchanged."""
    ledger = BlobLedger(spark, new_scratch_path(spark, "blobs"))
    return ledger.redact(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document's chunks with their token ids.

    A null or empty text yields only the end-of-sequence token.
    """
    return queries.with_checksums(queries.build_packed_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the materialized output of the final stage."""
    docs = queries.documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.supersede(docs, stage(spark, docs, sf_dir))
        return set_aside(final_stage(spark, docs, sf_dir))
