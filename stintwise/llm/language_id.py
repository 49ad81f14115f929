"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel counts the character n-grams of several lengths that two texts have in common, normalised
so that self-similarity is 1. A one-versus-rest regression per language is solved in the span of
Nyström landmarks. Scoring is one matrix product per batch of texts: the presence matrix over the
landmarks' n-grams times the per-language n-gram weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    posexplode,
    substring,
)

from stintwise.llm.batches import (
    run_starts,
    slice_by_size,
    iter_text_batches,
    iter_rows,
)
from stintwise.llm.documents import (
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from stintwise.llm.stages import StagingWorkspace, limit_arrow_batches
from stintwise.llm.training import (
    nystrom_map,
    sample_per_label,
    sample_within_byte_budget,
)

UNDETERMINED = "und"
SAMPLE_ROWS = 1000
SAMPLE_BYTES = 64 << 20
LANDMARKS = 512
LANDMARK_CHARS = 300

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 22
# Augment each example with excerpts of these lengths, since short texts are hardest to classify.
_EXCERPT_CHARS = (12, 30, 80)
_RIDGE = 0.01
_SHARPNESS = 8.0

_TEXTS_PER_BATCH = 128
_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, sorted landmark n-gram features, and a feature-by-language weight matrix."""

    languages: list[str]
    features: np.ndarray
    weights: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` column and its ``score``, from 0 to 1.

        Texts are never truncated. A text that is null or has no letters gets ``und`` and 0, as does
        every text if the model has no languages. Ties go to the language that sorts first. Rows are
        scored independently, and empty input produces no rows.
        """
        limit_arrow_batches(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(astuple(self))

        @arrow_udf("lang_pred string, score double")
        def predict_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = LanguageModel(*broadcast_model.value)
            return map(
                model._predict, iter_text_batches(text_arrays, 16 * _CHARS_PER_BATCH)
            )

        predictions = documents.select(
            *alias_passthrough_columns(documents),
            predict_batches("text").alias("prediction"),
        )
        return restore_passthrough_columns(
            predictions.select("*", "prediction.*"), "lang_pred", "score"
        )

    def _predict(self, texts: list[str]) -> pa.StructArray:
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            batches = _iter_presence_vectors(
                [texts[i] for i in valid_indices], self.features
            )
            logits = np.vstack(
                [presence @ self.weights for presence in batches]
            ).astype(float)
            label_indices[valid_indices] = logits.argmax(axis=1)
            shifted_logits = logits - logits.max(axis=1, keepdims=True)
            scores[valid_indices] = 1 / np.exp(_SHARPNESS * shifted_logits).sum(axis=1)
        columns = [pa.array(labels[label_indices], pa.string()), scores.round(4)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_languages(
    documents: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    landmarks: int = LANDMARKS,
    landmark_chars: int = LANDMARK_CHARS,
) -> LanguageModel:
    """Train on at most ``sample_rows`` full texts per ``lang`` and ``sample_bytes`` in total.

    The ``landmarks`` are excerpts of ``landmark_chars`` characters from those texts, which bounds
    the model size. Examples are not truncated in either training or prediction.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows
    remain, as with empty input, the model has no languages. The normal equations are computed on
    the executors; only their sum and the landmarks are collected to the driver.
    """
    labelled = documents.select(col("lang").alias("label"), "text").dropna()
    with StagingWorkspace(documents.sparkSession) as stages:
        sample = stages.keep(
            sample_within_byte_budget(
                labelled.where(col("text").rlike(r"\p{L}")), sample_rows, sample_bytes
            )
        )
        languages = sorted(
            row.label for row in sample.select("label").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                [], np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
            )
        start = pmod("draw", greatest(F.length("text") - landmark_chars, lit(1))) + 1
        landmark_rows = sample_per_label(sample, max(landmarks // len(languages), 1))
        excerpts = landmark_rows.select(
            substring("text", start.cast("int"), landmark_chars)
        ).collect()
        marks = sorted(excerpt for (excerpt,) in excerpts)
        features = np.unique(
            np.concatenate([_extract_ngrams([landmark])[1] for landmark in marks])
        )
        accumulate_partition = partial(
            _accumulate_normal_equations, marks, features, languages
        )
        sums = (
            sample.mapInArrow(accumulate_partition, "terms array<double>")
            .select(posexplode("terms").alias("place", "term"))
            .groupBy("place")
            .agg(F.sum("term").alias("term"))
            .toArrow()
            .sort_by("place")
        )
    gram, moments = np.hsplit(
        sums["term"].to_numpy().reshape(len(marks), -1), [len(marks)]
    )
    landmark_vectors = np.vstack(list(_iter_presence_vectors(marks, features)))
    projection = nystrom_map(landmark_vectors @ landmark_vectors.T)
    regularised_gram = projection.T @ gram @ projection + _RIDGE * np.eye(
        projection.shape[1]
    )
    dual_coef = projection @ np.linalg.solve(regularised_gram, projection.T @ moments)
    return LanguageModel(
        languages, features, landmark_vectors.T @ dual_coef.astype(np.float32)
    )


def _accumulate_normal_equations(
    marks: list[str],
    features: np.ndarray,
    languages: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum ``K'[K Y]`` over one partition, for kernel values K and one-versus-rest targets Y."""
    landmark_vectors = np.vstack(list(_iter_presence_vectors(marks, features)))
    sums = np.zeros((len(marks), len(marks) + len(languages)))
    for batch in batches:
        texts, label_indices = [], []
        for label, text, random_key in iter_rows([batch]):
            for length in (len(text), *_EXCERPT_CHARS):
                start = random_key % max(len(text) - length + 1, 1)
                texts.append(text[start : start + length])
                label_indices.append(languages.index(label))
        kernel = np.vstack(
            [
                presence @ landmark_vectors.T
                for presence in _iter_presence_vectors(texts, features)
            ]
        )
        sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[label_indices]])
    yield pa.record_batch({"terms": [sums.ravel()]})


def _iter_presence_vectors(
    texts: Sequence[str], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield consecutive batches of presence vectors, L2-normalised then restricted to ``features``."""
    hash_to_column = np.full(1 << _FEATURE_BITS, len(features), np.int32)
    hash_to_column[features] = np.arange(len(features))
    sizes = np.maximum(
        [len(text) for text in texts], _CHARS_PER_BATCH // _TEXTS_PER_BATCH
    )
    for batch_slice in slice_by_size(sizes, _CHARS_PER_BATCH):
        text_indices, ngram_hashes = _extract_ngrams(texts[batch_slice])
        ngram_counts = np.diff(
            text_indices.searchsorted(
                np.arange(len(sizes[batch_slice]) + 1, dtype=np.uint32)
            )
        )
        presence = np.zeros((len(ngram_counts), len(features) + 1), np.float32)
        presence[text_indices, hash_to_column[ngram_hashes]] = (
            ngram_counts.astype(np.float32) ** -0.5
        ).repeat(ngram_counts)
        yield presence[:, :-1]


def _extract_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs as two parallel arrays."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_indices = np.arange(len(texts), dtype=np.uint32).repeat(
        [len(text) for text in padded]
    )
    keys = np.zeros(0, np.uint32)
    # Deduplicate chunk by chunk to avoid materialising all n-grams of a very long text at once.
    for start in range(0, len(code_points), 2 * _CHARS_PER_BATCH):
        chunk = slice(start, start + 2 * _CHARS_PER_BATCH + _MAX_NGRAM_LENGTH - 1)
        keys = np.sort(
            np.concatenate(
                [keys, *_iter_ngram_keys(code_points[chunk], text_indices[chunk])]
            )
        )
        keys = keys[run_starts(keys)]
    return keys >> _FEATURE_BITS, keys & ((1 << _FEATURE_BITS) - 1)


def _iter_ngram_keys(
    code_points: np.ndarray, text_indices: np.ndarray
) -> Iterator[np.ndarray]:
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys = text_indices[offset:] << _FEATURE_BITS | hashes >> (32 - _FEATURE_BITS)
        yield keys[text_indices[offset:] == text_indices[: len(keys)]]
