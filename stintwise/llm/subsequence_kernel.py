"""The gap-weighted subsequence kernel (Lodhi et al., 2002) for words and text windows.

Two words are similar if they share subsequences of three and four characters, including start and
end markers. A subsequence's weight decays with each skipped character, so ``idxiot`` and ``idiiot``
stay close to ``idiot``. Subsequences are hashed into a fixed number of features by XORing one hash
per character and position.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np

from stintwise.llm.batches import mixed, ranges, run_starts, runs

LENGTHS = (3, 4)
DECAY = 0.6
MAX_SKIPPED = 3
FEATURE_BITS = 20

_WORDS_PER_BATCH = 512
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=max(LENGTHS), dtype=np.uint64) | 1
)
# Possible character offsets of a subsequence relative to its start, and the largest such offset.
_OFFSET_PATTERNS = sorted(
    (0, *rest)
    for length in LENGTHS
    for rest in combinations(range(1, length + MAX_SKIPPED), length - 1)
)
_MAX_OFFSET = max(LENGTHS) + MAX_SKIPPED - 1
_ROUNDING = 1e-3


class SparseFeatures(NamedTuple):
    """The non-zero entries of the L2-normalised feature vectors for a batch of words."""

    words: np.ndarray
    features: np.ndarray
    values: np.ndarray


class QuantizedWeights(NamedTuple):
    """Weights rounded up to int8 multiples of ``step`` so that they fit in the CPU cache."""

    steps: np.ndarray
    step: float

    @classmethod
    def of(cls, weights: np.ndarray) -> Self:
        """Quantize ``weights``, rounding up so each result is an upper bound on the original."""
        step = float(np.abs(weights).max()) / 126 or 1.0
        return cls(np.ceil(weights / step).astype(np.int8), step)


class SubsequenceKernel:
    """An explicit feature map whose inner products give the normalised kernel."""

    def __init__(self) -> None:
        self._picks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._least_norms = [0.0]

    def entries(self, words: Sequence[str]) -> Iterator[SparseFeatures]:
        """Yield sparse feature vectors for non-empty words, batched by word length."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            bucket = np.flatnonzero(lengths == length)
            for start in range(0, len(bucket), _WORDS_PER_BATCH):
                word_ids = bucket[start : start + _WORDS_PER_BATCH]
                delimited = "".join(
                    [f"^{words[word_id]}$" for word_id in word_ids.tolist()]
                )
                codes = np.frombuffer(delimited.encode("utf-32-le"), "<u4").reshape(
                    -1, length + 2
                )
                yield self._vectors(word_ids, codes)

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_entries = [
            np.concatenate(field) for field in zip(*self.entries(landmarks))
        ]
        landmark_ids, features, values = (
            field[landmark_entries[1].argsort()] for field in landmark_entries
        )
        kernel = np.zeros((len(words), len(landmarks)))
        for batch in self.entries(words):
            starts = np.searchsorted(features, batch.features)
            counts = np.searchsorted(features, batch.features, side="right") - starts
            matches = ranges(starts, counts)
            flat_indices = (
                batch.words.repeat(counts) * len(landmarks) + landmark_ids[matches]
            )
            terms = batch.values.repeat(counts) * values[matches]
            np.add.at(kernel.ravel(), flat_indices, terms.astype(float))
        return kernel

    def combination(
        self, landmarks: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Return the weighted sum of the landmarks' feature vectors as a dense array."""
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        for batch in self.entries(landmarks):
            np.add.at(weights, batch.features, batch.values * coefficients[batch.words])
        return weights

    def products(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute each word's inner product with a weight vector from ``combination``."""
        products = np.zeros(len(words))
        for batch in self.entries(words):
            starts, _ = runs(run_starts(batch.words))
            terms = batch.values * weights.take(batch.features)
            products[batch.words[starts]] = np.add.reduceat(terms, starts)
        return products

    def may_exceed(
        self,
        text: str,
        boundaries: np.ndarray,
        windows: np.ndarray,
        weights: QuantizedWeights,
        threshold: float,
    ) -> np.ndarray:
        """Return a mask that is false for windows whose ``products`` cannot exceed ``threshold``.

        ``windows`` has two rows, holding each window's start and end index into ``boundaries``.
        Prefix sums give an upper bound on the unnormalised product. The norm's lower bound is its
        value when no subsequence repeats.
        """
        starts, ends = windows
        if threshold <= 0 or not len(starts):
            return np.ones(len(starts), bool)
        lengths = boundaries[ends] - boundaries[starts]
        for length in range(len(self._least_norms), lengths.max() + 1):
            self._least_norms.append(
                np.linalg.norm(DECAY ** self._subsequences(length + 2)[1])
            )
        scaled_thresholds = (
            (threshold - _ROUNDING) / weights.step * np.array(self._least_norms)
        )
        start_sums, end_sums = _edge_sums(text, boundaries, weights.steps)
        above_threshold = start_sums.take(starts) + end_sums.take(
            ends
        ) > scaled_thresholds.take(lengths)
        # The bound does not hold for windows short enough for one subsequence to span both ends.
        return above_threshold | (lengths < _MAX_OFFSET)

    def _vectors(self, word_ids: np.ndarray, codes: np.ndarray) -> SparseFeatures:
        positions, skip_counts = self._subsequences(codes.shape[1])
        padded = np.column_stack([codes, np.zeros(len(codes), np.uint32)])
        # Pack the skip count into the low byte so one sort groups a word's identical subsequences.
        keys = np.tile(skip_counts, (len(codes), 1))
        for hashes, indices in zip(_hash_by_position(padded), positions):
            keys ^= (hashes.astype(np.uint32) << 8).take(indices, axis=1)
        keys = np.sort(keys, axis=1).ravel()
        is_run_start = run_starts(keys >> 8)
        is_run_start[:: len(skip_counts)] = True
        starts = is_run_start.nonzero()[0]
        decays = np.float32(DECAY) ** np.arange(MAX_SKIPPED + 1, dtype=np.float32)
        values = np.add.reduceat(decays.take(keys & 0xFF), starts)
        counts = np.diff(
            starts.searchsorted(np.arange(len(codes) + 1) * len(skip_counts))
        )
        norms = np.sqrt(np.add.reduceat(values * values, counts.cumsum() - counts))
        return SparseFeatures(
            word_ids.repeat(counts), keys[starts] >> 8, values / norms.repeat(counts)
        )

    def _subsequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each subsequence's character positions, padded with ``size``, and skip count."""
        if size not in self._picks:
            subsequences = [
                (first, *rest)
                for length in LENGTHS
                for first in range(size)
                for rest in combinations(
                    range(first + 1, min(first + length + MAX_SKIPPED, size)),
                    length - 1,
                )
            ]
            skip_counts = np.array(
                [seq[-1] - seq[0] + 1 - len(seq) for seq in subsequences], np.uint32
            )
            padded = [seq + (size,) * (max(LENGTHS) - len(seq)) for seq in subsequences]
            self._picks[size] = np.array(padded).T, skip_counts
        return self._picks[size]


def _edge_sums(
    text: str, boundaries: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each boundary's contribution to the unnormalised product as a window start and end."""
    padding = "\0" * _MAX_OFFSET
    hashes = _hash_by_position(
        np.frombuffer(f"{padding}{text}{padding}".encode("utf-32-le"), "<u4")
    )
    shifted = [
        hashes[:, _MAX_OFFSET + offset :][:, : len(text)]
        for offset in range(_MAX_OFFSET + 1)
    ]
    weights_by_start, weights_by_end = np.zeros(
        (2, len(text) + _MAX_OFFSET + 1), np.float32
    )
    for span, terms in _iter_decayed_weights(shifted, _OFFSET_PATTERNS, weights):
        weights_by_start[1:][: len(text)] += terms
        weights_by_end[1 + span :][: len(text)] += terms
    context = [
        hashes.take(boundaries + offset, axis=1) for offset in range(2 * _MAX_OFFSET)
    ]
    start_hash, end_hash = (
        _hash_by_position(np.array([ord(marker)])) for marker in "^$"
    )
    end_patterns = sorted(
        tuple(offset + _MAX_OFFSET - pattern[-1] for offset in pattern)
        for pattern in _OFFSET_PATTERNS
    )
    start_terms = sum(
        terms
        for _, terms in _iter_decayed_weights(
            [start_hash, *context[_MAX_OFFSET:]], _OFFSET_PATTERNS, weights
        )
    )
    end_terms = sum(
        terms
        for _, terms in _iter_decayed_weights(
            [*context[:_MAX_OFFSET], end_hash], end_patterns, weights
        )
    )
    start_cumsum, end_cumsum = (
        sums.cumsum(dtype=float)[boundaries]
        for sums in (weights_by_start, weights_by_end)
    )
    return start_terms - start_cumsum, end_terms + end_cumsum


def _iter_decayed_weights(
    columns: Sequence[np.ndarray],
    patterns: Sequence[tuple[int, ...]],
    weights: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(span, decayed weight sum)`` for the subsequences selected by sorted ``patterns``.

    ``columns`` holds the output of ``_hash_by_position``. Adjacent patterns reuse the keys of their
    common prefix.
    """
    sums, keys, previous = {}, [], ()
    for pattern in patterns:
        while previous[: len(keys)] != pattern[: len(keys)]:
            keys.pop()
        for position in range(len(keys), len(pattern)):
            char_hashes = columns[pattern[position]][position]
            keys.append(keys[-1] ^ char_hashes if keys else char_hashes)
        previous = pattern
        group = (pattern[-1] - pattern[0], len(pattern))
        terms = weights.take(keys[-1], mode="wrap")
        sums[group] = (
            np.add(sums[group], terms, dtype=np.int16) if group in sums else terms
        )
    for (span, length), total in sums.items():
        yield span, np.float32(DECAY ** (span + 1 - length)) * total


def _hash_by_position(codes: np.ndarray) -> np.ndarray:
    """Hash each character for every position in a subsequence. Zero padding hashes to zero."""
    mixed_codes = mixed(codes.astype(np.uint64), np.uint64(0))
    hashes = np.multiply.outer(_MULTIPLIERS, mixed_codes)
    hashes >>= np.uint64(64 - FEATURE_BITS)
    return hashes.view(np.int64)
