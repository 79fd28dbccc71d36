"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from starledger.llm import queries
from starledger.sources.scratch import set_aside
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    decode_token_ids,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_dicts

# The insults and the credential are synthetic test data.
SEEDED_DOCUMENTS = {
    "junk": (101, generate_text(11, 80).replace(" ", " | ")),
    "toxic": (
        102,
        f"{generate_text(12, 40)} idiot moron loser {generate_text(13, 20)} stupid trash",
    ),
    "original": (103, generate_text(14, 300)),
    "near copy": (104, f"{generate_text(14, 300)} and more"),
    "leak": (105, f"{generate_text(15, 50)} password = made-up-password"),
}


def test_stages_filter_redact_and_pack_expected_documents(spark, data_dir):
    docs_df = make_corpus_df(
        spark, [*EDGE_CASE_DOCUMENTS, *SEEDED_DOCUMENTS.values()]
    ).withColumn("n_chars", length("text").cast("long"))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_by_stage = {}
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, set_aside(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_by_stage[name] = Counter(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )
    assert dropped_by_stage == {
        "quality_rules": Counter([1, 2, 3, 4, 7, 7, -8, 9, 101]),
        "toxicity": Counter([102]),
        "near_duplicates": Counter([5, 6, 104]),
        "secret_scan": Counter(),
    }

    retained_docs = {row["doc_id"]: row for row in collect_dicts(docs_df)}
    assert retained_docs[105]["text"].endswith("password = [SECRET]")
    pieces = sorted(
        collect_dicts(pack_stage(spark, docs_df, data_dir)),
        key=lambda piece: piece["start"],
    )
    for doc_id, row in retained_docs.items():
        ids = decode_token_ids(
            b"".join(piece["ids"] for piece in pieces if piece["doc_id"] == doc_id)
        )
        assert ids == reference_token_ids(queries.BYTE_VOCABULARY, row["text"]) and row[
            "n_chars"
        ] == len(row["text"])


def test_pipeline_end_to_end(spark, small_dir):
    packed_doc_ids = {
        row["doc_id"] for row in collect_dicts(corpus_pipeline.run(spark, small_dir))
    }
    labels = collect_dicts(spark.read.parquet(f"{small_dir}/labels.parquet"))
    clean_doc_retained = [
        row["doc_id"] in packed_doc_ids
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    assert sum(clean_doc_retained) > 0.8 * len(clean_doc_retained)
    assert not any(
        row["doc_id"] in packed_doc_ids for row in labels if not row["quality"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_corpus(spark, tmp_path, name, stage):
    empty_df = make_corpus_df(spark, [])
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    empty_df.withColumn("toxic", lit(1)).write.parquet(str(tmp_path / "labels.parquet"))
    assert stage(spark, empty_df, str(tmp_path)).isEmpty()
