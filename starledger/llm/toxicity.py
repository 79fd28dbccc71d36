"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation confirms some documents as toxic and leaves the rest unlabelled. Unlabelled text is a mixture with a known
fraction of toxic text, the class prior. The risk on non-toxic text is therefore the risk on unlabelled text minus the
prior times the risk on confirmed text. Overfitting drives this estimate below zero, so training constrains it to be
non-negative.

The classifier is a linear model over hashed words and word prefixes, and uses the text as its only input.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starledger.functions import ColumnOrName
from starledger.llm.columns import text_digest, text_or_empty
from starledger.llm.workers import sizes_to_offsets, prepare_workers
from starledger.operators.joins import skew_aware_join
from starledger.sources.scratch import Workspace

TOXICITY_THRESHOLD = 0.5

_FEATURE_BITS = 22
_STEM_LENGTHS = range(3, 9)
_MAX_VECTORIZED_LETTERS = 24
_LETTER_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TYPICAL_WORD_COUNT = 200

# Feature values are summed as fixed-point integers so that the totals do not depend on partitioning.
_FIXED_POINT_SCALE = 256

_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    A feature is selected if its toxic-to-neutral likelihood ratio, computed over all distinct texts, exceeds
    `min_odds`. The weights are then fitted in a single process on a sample of at most `max_confirmed` confirmed and
    `max_unlabelled` unlabelled distinct texts.
    """

    max_confirmed: int = 20_000
    max_unlabelled: int = 60_000
    min_odds: float = 20.0
    sparsity: float = 0.003
    steps: int = 300
    learning_rate: float = 0.3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear classifier with a bias and one weight for each of the sorted `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return a score from 0 to 1 for the full, untruncated text. Null and empty texts get the lowest score."""
        prepare_workers(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            rows, features, values = _count_features(texts, self.features)
            weighted_values = (
                values * self.weights[np.searchsorted(self.features, features)]
            )
            return pa.array(
                _sigmoid(self.bias + np.bincount(rows, weighted_values, len(texts)))
            )

        return toxicity(text_or_empty(text))

    def classify(
        self, docs_df: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `score` and `predicted`, which is 1 if the score is at least `TOXICITY_THRESHOLD`.

        The result has one row per input row, including duplicates and rows with a null id. Other columns are ignored.
        """
        scored_df = docs_df.select(
            col(doc_id).alias("doc_id"),
            self.score(docs_df.sparkSession, text).alias("score"),
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
        )

    def keep_harmless(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that score below `TOXICITY_THRESHOLD`, unchanged."""
        return docs_df.filter(
            self.score(docs_df.sparkSession, text) < TOXICITY_THRESHOLD
        )


def train_toxicity(
    docs_df: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model with the ids in `confirmed_df` as positives and the distinct texts of `docs_df` as unlabelled data.

    `prior` is the fraction of distinct texts that are toxic. Texts are deduplicated, and a text is confirmed if any of
    its duplicates is. Null ids and ids with no matching document confirm nothing. Null texts are treated as empty, and
    other columns are ignored. With no documents or no confirmations, the model classifies everything as non-toxic.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    docs_df = docs_df.select(
        col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )
    docs_df = docs_df.withColumn("digest", text_digest("text"))
    confirmed_ids_df = (
        confirmed_df.select(col(doc_id).alias("doc_id"))
        .distinct()
        .withColumn("mark", lit(True))
    )
    labels_df = skew_aware_join(
        docs_df.drop("text"), confirmed_ids_df, "doc_id", "left"
    )
    flags = (count("mark") > 0).alias("is_confirmed"), (count("*") > 1).alias(
        "is_copied"
    )
    with Workspace(spark) as workspace:
        labels_df = workspace.keep(labels_df.groupBy("digest").agg(*flags))
        n_texts, n_confirmed = labels_df.agg(
            count("*"), count_if("is_confirmed")
        ).first()
        if not n_confirmed or prior <= 0:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias=-10.0)
        texts_df = docs_df.drop("doc_id")
        features_df = workspace.keep(
            _select_informative_features(
                _deduplicate_and_label_texts(texts_df, labels_df),
                n_confirmed / n_texts,
                prior,
                config,
            )
        )
        features = np.sort(features_df.toArrow()["feature"].to_numpy())

        confirmed_sample_df = (
            labels_df.filter("is_confirmed")
            .drop("is_copied")
            .orderBy("digest")
            .limit(config.max_confirmed)
        )
        sample_df = (
            texts_df.join(broadcast(confirmed_sample_df), "digest", "left")
            .withColumn(
                "is_drawn",
                pmod(xxhash64("digest"), lit(n_texts)) < config.max_unlabelled,
            )
            .filter("is_confirmed or is_drawn")
        )
        vectors_df = workspace.keep(
            _vectorize(sample_df, features).dropDuplicates(["digest"])
        ).orderBy("digest")
        positive = vectors_df.filter("is_confirmed").toArrow()
        unlabelled = (
            vectors_df.filter("is_drawn").limit(config.max_unlabelled).toArrow()
        )
    return ToxicityModel(
        features, *fit_weights(positive, unlabelled, len(features), prior, config)
    )


def fit_weights(
    positive: pa.Table,
    unlabelled: pa.Table,
    n_features: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk under the sigmoid loss with Adam. Rows hold sparse `columns` and `values`.

    Weights are clipped at zero, so benign words can offset toxic ones only through length normalisation.
    """
    sample = pa.concat_tables([positive, unlabelled])
    columns, values = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("columns", "values")
    )
    rows = np.repeat(
        np.arange(len(sample)),
        sample["columns"].combine_chunks().value_lengths().to_numpy(),
    )
    is_positive = np.arange(len(sample)) < len(positive)
    pos_risk_weights = is_positive * prior / len(positive)
    neg_risk_weights = ~is_positive / max(1, len(unlabelled)) - pos_risk_weights
    l1_penalty = np.append(
        np.full(n_features, config.sparsity * prior / np.sqrt(len(positive))), 0
    )

    parameters = np.append(np.zeros(n_features), -1.0)
    first_moment = np.zeros(n_features + 1)
    second_moment = 0.0
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            parameters[-1]
            + np.bincount(rows, values * parameters[columns], len(sample))
        )
        is_overfitting = neg_risk_weights @ scores < 0
        logit_grads = (
            (
                -neg_risk_weights
                if is_overfitting
                else neg_risk_weights - pos_risk_weights
            )
            * scores
            * (1 - scores)
        )
        gradient = (
            np.append(
                np.bincount(columns, values * logit_grads[rows], n_features),
                logit_grads.sum(),
            )
            + l1_penalty
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            config.learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _deduplicate_and_label_texts(
    texts_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return one row per distinct `text`, with its `is_confirmed` label.

    A fixed-size Bloom filter identifies texts that are definitely neither duplicated nor confirmed, and those skip the
    shuffle. The rest are deduplicated and joined by digest, so false positives cost time but do not affect the result.
    """
    word_index = pmod(xxhash64("digest"), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, pmod(hash(digest), 64))")
    bitmap_df = (
        labels_df.filter("is_confirmed or is_copied")
        .groupBy(word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    texts_df = texts_df.withColumn("word", word_index).join(
        broadcast(bitmap_df), "word", "left"
    )
    is_bitmap_miss = coalesce("bits", lit(0)).bitwiseAND(bit_mask) == 0
    misses_df = texts_df.filter(is_bitmap_miss).select(
        "text", lit(False).alias("is_confirmed")
    )
    hits_df = (
        texts_df.filter(~is_bitmap_miss)
        .select("digest", "text")
        .dropDuplicates(["digest"])
        .join(labels_df, "digest")
    )
    return misses_df.unionByName(hits_df.select(*misses_df.columns))


def _select_informative_features(
    labelled_df: DataFrame,
    confirmed_fraction: float,
    prior: float,
    config: TrainingConfig,
) -> DataFrame:
    """Select features whose documents are confirmed at the rate of toxic documents rather than at the base rate.

    Each document is weighted by its length-normalised feature value. Long documents contain many rare words by chance,
    and would otherwise give each of them as much evidence as a short document gives its toxic words.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _FEATURE_BITS), np.int64)
        for batch in batches:
            rows, features, values = _count_features(batch["text"])
            scaled_values = np.ceil(values * _FIXED_POINT_SCALE).astype(np.int64)
            is_confirmed = batch["is_confirmed"].to_numpy(zero_copy_only=False)[rows]
            np.add.at(counts[0], features[~is_confirmed], scaled_values[~is_confirmed])
            np.add.at(counts[1], features[is_confirmed], scaled_values[is_confirmed])
        seen_features = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "feature": seen_features,
                "others": counts[0, seen_features],
                "confirmed": counts[1, seen_features],
            }
        )

    rate_if_toxic = min(confirmed_fraction / prior, 0.9)
    rate_if_neutral = min(confirmed_fraction, 0.9 * rate_if_toxic)
    confirmed_weight = np.log(rate_if_toxic / rate_if_neutral)
    unconfirmed_weight = np.log((1 - rate_if_neutral) / (1 - rate_if_toxic))
    log_odds = (
        F.sum("confirmed") * float(confirmed_weight)
        - F.sum("others") * float(unconfirmed_weight)
    ) / _FIXED_POINT_SCALE
    return (
        labelled_df.select("text", "is_confirmed")
        .mapInArrow(count_partition, "feature long, others long, confirmed long")
        .groupBy("feature")
        .agg(log_odds.alias("log_odds"))
        .filter(col("log_odds") > float(np.log(config.min_odds)))
    )


def _vectorize(docs_df: DataFrame, features: np.ndarray) -> DataFrame:
    """Replace `text` with the `columns` and `values` of its sparse vector over the selected features."""

    @arrow_udf("columns array<int>, values array<float>")
    def vector(texts: pa.Array) -> pa.Array:
        rows, matched_features, values = _count_features(texts, features)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
            np.int32
        )
        field_arrays = np.searchsorted(features, matched_features).astype(
            np.int32
        ), values.astype(np.float32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, array) for array in field_arrays],
            ["columns", "values"],
        )

    return (
        docs_df.withColumn("vector", vector("text"))
        .select("*", "vector.*")
        .drop("text", "vector")
    )


def _count_features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix in COO format as (rows, features, values). Values are normalised by text length."""
    lowercased = [f"{text.lower()} " for text in texts.to_pylist()]
    letters = _build_alphanumeric_table()[
        np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    ]
    is_letter = letters != 0
    positions = np.flatnonzero(is_letter & ~np.roll(is_letter, 1))
    n_words = np.diff(
        np.searchsorted(positions, sizes_to_offsets([len(text) for text in lowercased]))
    )
    row_bits = np.repeat(np.arange(len(texts)) << _FEATURE_BITS, n_words)
    is_selected = np.full(1 << _FEATURE_BITS, selected_features is None)
    is_selected[[] if selected_features is None else selected_features] = True

    def pack_keys(hashes: np.ndarray, row_bits: np.ndarray) -> np.ndarray:
        features = (hashes >> 64 - _FEATURE_BITS).view(np.int64)
        return (row_bits | features)[is_selected[features]]

    # Hash all words in one vectorized step per letter, dropping each word from the active set when it ends.
    keys, hashes = [], np.zeros(len(positions), np.uint64)
    for length in range(1, _MAX_VECTORIZED_LETTERS + 1):
        hashes = (hashes + letters[positions]) * _LETTER_HASH_MULTIPLIER
        if length in _STEM_LENGTHS:
            keys.append(pack_keys(hashes, row_bits))
        has_next_letter = is_letter[positions + 1]
        finished = np.flatnonzero(~has_next_letter)
        active = np.flatnonzero(has_next_letter)
        keys.append(
            pack_keys(hashes[finished] * _LETTER_HASH_MULTIPLIER, row_bits[finished])
        )
        positions, hashes, row_bits = (
            positions[active] + 1,
            hashes[active],
            row_bits[active],
        )
    if len(positions):
        keys.append(
            pack_keys(
                _finish_long_word_hashes(hashes, letters, positions)
                * _LETTER_HASH_MULTIPLIER,
                row_bits,
            )
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _FEATURE_BITS
    features = keys & (1 << _FEATURE_BITS) - 1
    return (
        rows,
        features,
        np.log2(1 + counts / (1 + n_words / _TYPICAL_WORD_COUNT)[rows]),
    )


def _finish_long_word_hashes(
    hashes: np.ndarray, letters: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Finish hashing the words that continue at `positions`. The hash is polynomial, so each suffix is added at once."""
    delimiter_positions = np.flatnonzero(letters == 0)
    word_ends = delimiter_positions[np.searchsorted(delimiter_positions, positions)]
    suffix_lengths = word_ends - positions
    offsets = sizes_to_offsets(suffix_lengths)
    distance_to_end = np.repeat(offsets[1:], suffix_lengths) - np.arange(offsets[-1])
    powers = np.cumprod(np.full(suffix_lengths.max(), _LETTER_HASH_MULTIPLIER))
    terms = (
        letters[np.repeat(word_ends, suffix_lengths) - distance_to_end]
        * powers[distance_to_end - 1]
    )
    return hashes * powers[suffix_lengths - 1] + np.add.reduceat(terms, offsets[:-1])


@cache
def _build_alphanumeric_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to themselves and all others to 0."""
    return np.fromiter(
        (
            code_point * chr(code_point).isalnum()
            for code_point in range(sys.maxunicode + 1)
        ),
        np.uint32,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
