"""Tests for the positive-unlabelled toxicity classifier, evaluated on held-out rows."""

import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, crc32, when

from starledger.llm import queries
from starledger.llm.toxicity import (
    _LETTER_HASH_MULTIPLIER,
    ToxicityModel,
    TrainingConfig,
    _count_features,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_counter,
    make_corpus_df,
    generate_text,
)
from tests.support import collect_dicts

# Nonsense words used as placeholders for insults.
INSULTS = ["grobnik", "grobniks", "snarfle", "snarfled", "quux"]


def generate_toxic_text(seed: int, n_words: int = 60) -> str:
    return f"{generate_text(seed, n_words)} {' '.join(random.Random(seed).choices(INSULTS, k=3 + n_words // 60))}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on a corpus that is 10% toxic, with only a third of the toxic documents labelled positive."""
    documents = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 10 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(100, 2_100)
    ]
    positives = [
        (doc_id, None) for doc_id in [*range(100, 2_100, 30), 100, None, 999_999]
    ]
    config = TrainingConfig(max_confirmed=60, max_unlabelled=1_500)
    return train_toxicity(
        make_corpus_df(spark, [*documents, *EDGE_CASE_DOCUMENTS]),
        make_corpus_df(spark, positives),
        0.1,
        config,
    )


def test_classifies_unseen_texts(spark, model):
    documents = [
        (
            doc_id,
            generate_toxic_text(doc_id) if doc_id % 2 else generate_text(doc_id, 60),
        )
        for doc_id in range(5_000, 5_200)
    ]
    documents += [
        (5_201, generate_toxic_text(1, 30_000)),
        (5_203, generate_toxic_text(2).upper().replace(" ", "!! ")),
    ]
    assert row_counter(
        model.classify(make_corpus_df(spark, documents)), "doc_id", "predicted"
    ) == {(doc_id, doc_id % 2): 1 for doc_id, _ in documents}


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = make_corpus_df(spark, EDGE_CASE_DOCUMENTS)
    rows = collect_dicts(model.classify(docs_df))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row["score"] < 0.5 for row in rows)
    assert row_counter(
        model.keep_harmless(
            docs_df.union(make_corpus_df(spark, [(11, generate_toxic_text(1))]))
        )
    ) == row_counter(docs_df)


def test_empty_or_blank_training_data(spark):
    non_empty_df = make_corpus_df(spark, [(1, generate_toxic_text(1))])
    empty_df = make_corpus_df(spark, [])
    for docs_df, positives_df in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        model = train_toxicity(docs_df, positives_df, 0.1)
        assert row_counter(model.classify(non_empty_df), "predicted") == {(0,): 1}
        assert model.classify(empty_df).isEmpty()
    blank_df = make_corpus_df(spark, [(1, None), (2, "")])
    assert (
        train_toxicity(blank_df, blank_df, 1.0)
        .classify(blank_df)
        .filter("score between 0 and 1")
        .count()
        == 2
    )


def test_spurious_word_in_long_positives_is_not_selected_as_feature(spark):
    def select_features_with(spurious_word: str) -> list[int]:
        documents = [
            (
                doc_id,
                (
                    generate_toxic_text(doc_id)
                    if doc_id % 10 == 0
                    else generate_text(doc_id, 60)
                ),
            )
            for doc_id in range(100, 400)
        ]
        documents += [
            (doc_id, f"{generate_toxic_text(doc_id, 3_000)} {spurious_word}")
            for doc_id in range(3)
        ]
        positives = [(doc_id, None) for doc_id in [*range(3), *range(100, 400, 30)]]
        return train_toxicity(
            make_corpus_df(spark, documents), make_corpus_df(spark, positives), 0.1
        ).features.tolist()

    assert select_features_with("hydrangea") == select_features_with("ba") != []


@pytest.mark.parametrize("length", [24, 25, 26, 100_000])
def test_long_words_are_hashed_without_truncation(length):
    words = ["a" * length, "a" * (length - 1) + "b", "中" * (length + 3)]
    row_indices, features, _ = _count_features(
        pa.array([f"so {word}" for word in words])
    )
    for row_index, word in enumerate(words):
        word_hash = 0
        for code_point in [*map(ord, word), 0]:
            word_hash = (word_hash + code_point) * int(_LETTER_HASH_MULTIPLIER) % 2**64
        assert word_hash >> 42 in features[row_indices == row_index]


def test_all_informative_features_are_selected(spark):
    # Synthetic insults, each appearing in 8 of the 800 toxic texts.
    insults = [
        " ".join(f"{group:02}{number}grobnik" for number in range(10))
        for group in range(100)
    ]
    documents = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {insults[doc_id % 100] if doc_id < 800 else ''}",
        )
        for doc_id in range(4_000)
    ]
    model = train_toxicity(
        make_corpus_df(spark, documents), make_corpus_df(spark, documents[:800]), 0.2
    )
    assert len(model.features) > 6_900
    assert row_counter(
        model.classify(make_corpus_df(spark, enumerate(insults))), "predicted"
    ) == {(1,): 100}


def test_duplicates_of_long_toxic_text_do_not_affect_scores(spark, data_dir, tmp_path):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    is_long_toxic_doc = col("doc_id") == 9_672
    new_ids_df = spark.range(-5_000, 0).toDF("doc_id")
    for table in ("documents", "labels"):
        df = spark.read.parquet(f"{dataset_dir}/{table}.parquet")
        duplicates_df = (
            df.filter(is_long_toxic_doc).drop("doc_id").crossJoin(new_ids_df)
        )
        df.unionByName(duplicates_df).write.parquet(f"{tmp_path}/{table}.parquet")
    scores_df = queries.toxicity_scores(spark, str(tmp_path)).filter("doc_id >= 0")
    toxic_df = scores_df.join(
        spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id"
    ).filter("held_out and toxic = 1")
    assert toxic_df.agg(avg("predicted")).first()[0] >= 0.9
    assert row_counter(scores_df) == row_counter(
        queries.toxicity_scores(spark, dataset_dir)
    )


def test_held_out_recall_and_precision(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    labelled_df = queries.toxicity_scores(spark, dataset_dir).join(
        spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id"
    )
    rows = collect_dicts(labelled_df)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert row_counter(queries.toxicity_scores(spark, str(tmp_path))) == row_counter(
        queries.toxicity_scores(spark, small_dir)
    )
