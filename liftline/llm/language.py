"""Language identification using one-vs-rest ridge regression with a string kernel.

A few examples per language serve as Nystroem landmarks. Tasks evaluate the kernel between the
training examples and the landmarks and return only partial sums, so the driver fits the model by
solving one small linear system. Because the kernel is a dot product of n-gram presence vectors, the
product of the landmarks and coefficients is precomputed, and scoring a batch is one sparse-dense
matrix multiplication. With hundreds of languages, the two factors are much smaller than their
product, so tasks apply them sequentially instead.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    length,
    row_number,
)

from liftline.llm.batches import limit_arrow_batch_size, slice_by_bytes
from liftline.llm.frames import unique_column_name, with_struct_fields
from liftline.llm.string_kernel import Landmarks, NgramVocabulary, solve_kernel_ridge
from liftline.runtime import CollectLimit, collect_bounded, create_local_df, materialize
from liftline.schema import require_columns

UNDETERMINED = "und"

# Low enough to keep texts that are very short or mix two or three known languages.
MIN_SCORE = 0.2

SLICE_BYTES = 1 << 17
NUM_FIT_TASKS = 16

# Maximum number of texts whose kernel values a task holds in memory at once.
MAX_TEXTS_PER_BATCH = 1_024

# The product of the landmarks and coefficients is precomputed only if it fits in this size.
MAX_FOLDED_BYTES = 32 << 20

MAX_LANGUAGES = CollectLimit("spark.liftline.maxLanguages", 4_096)
MAX_MODEL_BYTES = CollectLimit("spark.liftline.maxLandmarkBytes", 1 << 30)

_HAS_LETTER = r"text RLIKE r'\p{L}'"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters and size limits for training the language classifier.

    Training samples about ``examples_per_language`` distinct texts per language and collects
    ``landmarks_per_language`` of them to the driver. That number is reduced, to a minimum of one,
    if the total would exceed ``max_landmarks``. Texts longer than ``landmark_chars`` code points
    become landmarks only if there are too few shorter ones. Training fails if the language count
    exceeds ``max_languages`` or the landmarks sent to tasks exceed ``max_model_bytes``. Both limits
    default to Spark session settings.
    """

    examples_per_language: int = 2_000
    landmarks_per_language: int = 64
    max_order: int = 4
    penalty: float = 0.01
    max_languages: int | CollectLimit = MAX_LANGUAGES
    max_landmarks: int = 2_048
    landmark_chars: int = 20_000
    max_model_bytes: int | CollectLimit = MAX_MODEL_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with per-language weights for each n-gram or landmark."""

    languages: tuple[str, ...] = ()
    basis: NgramVocabulary | Landmarks | None = None
    weights: np.ndarray | None = None

    def classify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
            class_scores = self.basis.project(texts, self.weights)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                class_scores.argmax(axis=1)
            ]
            scores[has_letter] = class_scores.max(axis=1).clip(0, 1).round(6)
        return labels, scores


def fit_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    Rows must have a label and at least one letter to be used, and duplicate texts count once.
    Returns an empty model if no rows qualify.
    """
    require_columns(labelled_df, ["text", "lang"], "the labelled documents")
    examples, n_languages = _sample_examples(labelled_df, config)
    n_per_language = max(config.max_landmarks // max(n_languages, 1), 1)
    n_per_language = min(n_per_language, config.landmarks_per_language)
    is_long = length("text") > config.landmark_chars
    rank = row_number().over(Window.partitionBy("lang").orderBy(is_long, "draw"))
    landmark_rows = (
        examples.withColumn("place", rank)
        .filter(f"place <= {n_per_language}")
        .select("lang", "text")
    )
    if not (
        landmark_rows := collect_bounded(
            landmark_rows, "landmarks", n_per_language * n_languages
        )
    ):
        return LanguageModel()
    languages, texts = (tuple(sorted(set(values))) for values in zip(*landmark_rows))
    landmarks = Landmarks.of(texts, config.max_order)
    _check_model_size(labelled_df, landmarks.nbytes, config.max_model_bytes)
    landmark_kernel = np.concatenate([landmarks.kernel([text]) for text in texts])
    gram, moments = np.hsplit(
        _compute_normal_equations(examples, landmarks, languages), [len(texts)]
    )
    coefficients = solve_kernel_ridge(landmark_kernel, gram, moments, config.penalty)
    if 4 * len(landmarks.vocabulary.grams) * len(languages) > MAX_FOLDED_BYTES:
        return LanguageModel(languages, landmarks, coefficients)
    return LanguageModel(
        languages, landmarks.vocabulary, landmarks.gram_weights(coefficients)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], predicted from each row's full text only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. The score is the regression's estimate of the language's probability, and is near 0 for
    text that resembles no known language. Ties resolve to the first language in code point order,
    and duplicate rows get the same prediction.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose predicted language is in ``languages`` with at least ``min_score``.

    Predictions match ``with_language``, but rows are returned unchanged. ``languages`` defaults to
    all of the model's languages. Raises ``ValueError`` if the model is empty and any text contains
    a letter, since every row would otherwise be dropped.
    """
    if not model.languages and not docs.filter(_HAS_LETTER).isEmpty():
        raise ValueError(
            "no language was learned: label some documents in the column lang"
        )
    prediction_col = unique_column_name(docs, "language")
    prediction = col(prediction_col)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    predicted_df = docs.withColumn(prediction_col, _predict_language(docs, model))
    return predicted_df.filter(is_allowed & (prediction["score"] >= min_score)).drop(
        prediction_col
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    require_columns(docs, ["text"], "the documents")
    limit_arrow_batch_size(docs.sparkSession)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_batch_slices(texts):
                labels, scores = model.classify(
                    texts[row_slice].fill_null("").to_pylist()
                )
                columns = [pa.array(labels, pa.string()), pa.array(scores)]
                yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return arrow_udf(predict, "lang_pred string, score double")("text")


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    for start, end in slice_by_bytes(texts, SLICE_BYTES):
        for offset in range(start, end, MAX_TEXTS_PER_BATCH):
            yield slice(offset, min(offset + MAX_TEXTS_PER_BATCH, end))


def _check_model_size(df: DataFrame, n_bytes: int, limit: int | CollectLimit) -> None:
    is_setting = isinstance(limit, CollectLimit)
    if n_bytes > (limit.value(df.sparkSession) if is_setting else limit):
        limit_name = limit.setting if is_setting else "max_model_bytes"
        raise ValueError(
            f"the landmarks need {n_bytes:,} bytes; raise {limit_name} to allow that"
        )


def _sample_examples(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> tuple[DataFrame, int]:
    """Return a materialized, deduplicated sample stratified by language, and the language count.

    Sampling is based on a hash of the text, so it is independent of row order and partitioning.
    """
    valid_df = labelled_df.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "string(lang) AS lang", "text", "shiftrightunsigned(xxhash64(text), 1) AS draw"
    )
    counts = valid_df.groupBy("lang").agg(approx_count_distinct("draw"))
    counts = collect_bounded(
        counts, "languages (see max_languages)", config.max_languages
    )
    fractions = [
        (lang, config.examples_per_language / max(n_texts, 1))
        for lang, n_texts in counts
    ]
    fractions = create_local_df(
        labelled_df.sparkSession, fractions, "lang string, share double"
    )
    sample_df = valid_df.join(broadcast(fractions), "lang").filter(
        "draw <= share * pow(2, 63)"
    )
    return materialize(sample_df.drop("share").dropDuplicates(["lang", "draw"])), len(
        counts
    )


def _compute_normal_equations(
    examples: DataFrame, landmarks: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Return the block matrix [K'K | K'Y] for kernel matrix K and one-hot language labels Y."""
    n_landmarks = len(landmarks.scale)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            for row_slice in _iter_batch_slices(batch["text"]):
                kernel = landmarks.kernel(batch["text"][row_slice].to_pylist())
                labels = batch["lang"][row_slice].to_numpy(zero_copy_only=False)
                targets = labels[:, None] == np.array(languages, object)
                sums += kernel.T @ np.hstack([kernel, targets])
        row_slice = pa.array([row.tobytes() for row in sums])
        yield pa.record_batch(
            [np.arange(n_landmarks), row_slice], names=["landmark", "sums"]
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial) for partial in sorted(partials["sums"].to_pylist())
        )
        return pa.table(
            {"landmark": partials["landmark"][:1], "sums": [total.tobytes()]}
        )

    schema = "landmark long, sums binary"
    partitioned_df = examples.repartition(NUM_FIT_TASKS, "draw").sortWithinPartitions(
        "draw", "lang"
    )
    totals_df = (
        partitioned_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("landmark")
        .applyInArrow(merge_partial_sums, schema)
    )
    rows = sorted(collect_bounded(totals_df, "landmarks", n_landmarks))
    return np.array([np.frombuffer(row.sums) for row in rows])
