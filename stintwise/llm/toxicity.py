"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

The SVM scores every word and every window of adjacent words up to 24 characters long, ignoring
whitespace and punctuation. This stops surrounding text from diluting a single insult and catches
toxic phrases made of harmless words. The kernel also matches insults with letters inserted, dropped
or spaced out. Nystrom landmarks make the SVM linear, so scoring a word takes one sparse product. A
small logistic regression then combines a text's margins into a single score.

The SVM is trained on sentences, each represented by its highest-margin word or window. Labels may
apply to sentences or whole documents, so training uses multiple-instance learning (Andrews et al.,
2002). Every sentence in a clean text is a negative. Positives are the sentences in toxic texts that
the SVM predicts as toxic, so fitting and relabelling alternate until convergence. Initial labels
come from stems and phrases that are overrepresented in toxic texts.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from stintwise.llm.batches import (
    mixed,
    ranges,
    release_memory,
    releasing_memory,
    run_starts,
    iter_text_batches,
)
from stintwise.llm.documents import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from stintwise.llm.stages import limit_arrow_batches
from stintwise.llm.subsequence_kernel import QuantizedWeights, SubsequenceKernel
from stintwise.llm.training import (
    nystrom_map,
    sample_per_label,
    sample_within_byte_budget,
)

SAMPLE_ROWS = 1000
SAMPLE_BYTES = 12 << 20
NUM_LANDMARKS = 768
TRAINING_ROUNDS = 3
NEGATIVES_PER_FIT = 800

# A stem or phrase is initially labelled toxic if it meets both the LLR and rate ratio thresholds.
_STEM_LENGTHS = range(4, 9)
_MIN_STEM_LLR = 10.0
_MIN_STEM_RATE_RATIO = 12.0

_WORD_PASSES = 3
_MINED_WINDOW_MARGIN = -0.5
_SVM_COST = 10.0

_MAX_WORD_CHARS = 24
_BYTES_PER_BATCH = 1 << 20
_WINDOW_STARTS_PER_BATCH = 1 << 12
_WORD_CACHE_SIZE = 300_000

# Matches spaced-out letters and tokens that exceed the maximum word length.
_IRREGULAR_WORD_PATTERN = re.compile(
    rf"\s(?:((?:\w ){{3,}}\w\b)|\S{{{_MAX_WORD_CHARS + 1},}})"
)


class WordWindows(NamedTuple):
    """Word windows as parallel arrays of start position, word count, joined text and margin."""

    firsts: np.ndarray
    counts: np.ndarray
    spellings: np.ndarray
    margins: np.ndarray

    def peaks(self, token_margins: np.ndarray) -> Self:
        """Apply non-maximum suppression to overlapping windows.

        Windows that contain a toxic word are dropped to avoid counting that word twice.
        """
        positions = ranges(self.firsts, self.counts)
        offsets = self.counts.cumsum() - self.counts
        mask = np.maximum.reduceat(token_margins[positions], offsets) < np.minimum(
            self.margins, 0
        )
        max_margins = np.full(len(token_margins), -np.inf)
        np.maximum.at(
            max_margins,
            positions,
            np.where(mask, self.margins, -np.inf).repeat(self.counts),
        )
        mask &= self.margins == np.maximum.reduceat(max_margins[positions], offsets)
        return self.where(mask)

    def where(self, mask: np.ndarray) -> Self:
        """Return the windows selected by ``mask``."""
        return self._make(column[mask] for column in self)


_EMPTY_WINDOWS = WordWindows(
    np.zeros(0, int), np.zeros(0, int), np.zeros(0, object), np.zeros(0)
)


class TokenizedTexts(NamedTuple):
    """Texts encoded as a ``vocabulary`` plus the word ID, sentence ID and text ID of each token."""

    vocabulary: list[str]
    numbers: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Tokenize texts into lowercase words, stripping punctuation even inside a word."""
        normalized = [
            _IRREGULAR_WORD_PATTERN.sub(_split_irregular_word, f" {text}").replace(
                "\n", ". "
            )
            for text in texts
        ]
        tokens = pc.utf8_split_whitespace(pa.array(normalized, pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        stripped = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", ""
        )
        words = pc.if_else(pc.equal(stripped, ""), None, stripped).dictionary_encode()
        indices = encoded.indices.to_numpy()
        ends_sentence = pc.match_substring_regex(encoded.dictionary, "[.!?]$")
        ends_sentence = ends_sentence.to_numpy(zero_copy_only=False)[indices]
        text_ids = pc.list_parent_indices(tokens).to_numpy()
        word_ids = words.indices.fill_null(-1).to_numpy()[indices]
        columns = (
            word_ids,
            ends_sentence.cumsum() - ends_sentence + text_ids,
            text_ids,
        )
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(vocabulary, *(column[word_ids >= 0] for column in columns))

    def among(self, mask: np.ndarray) -> Self:
        """Return the tokens selected by ``mask``, with the vocabulary unchanged."""
        return self._make([self.vocabulary, *(column[mask] for column in self[1:])])

    def worst_of_sentences(
        self, margins: np.ndarray, windows: WordWindows = _EMPTY_WINDOWS
    ) -> WordWindows:
        """Return the highest-margin word or window per sentence, taking the first on ties."""
        positions = np.append(np.arange(len(self.numbers)), windows.firsts)
        all_margins = np.append(margins[self.numbers], windows.margins)
        order = np.lexsort((-all_margins, self.sentences[positions]))
        top = order[run_starts(self.sentences[positions[order]])]
        counts = np.append(np.ones(len(self.numbers), int), windows.counts)
        terms = np.append(
            np.array(self.vocabulary, object)[self.numbers], windows.spellings
        )
        return WordWindows(positions[top], counts[top], terms[top], all_margins[top])

    def uses(self, windows: WordWindows) -> Counter[str]:
        """Count the distinct words preceding each term, so duplicated text counts once."""
        contexts = dict.fromkeys(
            zip(windows.spellings, self.numbers[windows.firsts - 1].tolist())
        )
        return Counter(term for term, _ in contexts)

    def windows(
        self,
        kernel: SubsequenceKernel,
        weights: np.ndarray,
        bias: float,
        threshold: float,
    ) -> WordWindows:
        """Return all multi-word windows whose margin exceeds ``threshold``."""
        vocabulary = np.array(self.vocabulary, object)
        word_lengths = self.sizes()
        quantized = QuantizedWeights.of(weights)
        term_to_id = {}
        candidates = [np.zeros((3, 0), int)]
        for start in range(0, len(self.numbers), _WINDOW_STARTS_PER_BATCH):
            batch = slice(start, start + _WINDOW_STARTS_PER_BATCH + _MAX_WORD_CHARS)
            chars = "".join(vocabulary[self.numbers[batch]].tolist())
            offsets = np.append(0, word_lengths[self.numbers[batch]].cumsum())
            windows = _window_bounds(offsets, self.texts[batch])
            windows = windows[
                :,
                kernel.may_exceed(chars, offsets, windows, quantized, threshold - bias),
            ]
            batch_terms = (
                chars[begin:end] for begin, end in zip(*offsets[windows].tolist())
            )
            term_ids = np.fromiter(
                (term_to_id.setdefault(term, len(term_to_id)) for term in batch_terms),
                int,
            )
            candidates.append([start + windows[0], windows[1] - windows[0], term_ids])
        starts, counts, term_ids = np.hstack(candidates)
        terms = np.array(list(term_to_id), object)
        margins = (kernel.products(terms, weights) + bias)[term_ids]
        return WordWindows(starts, counts, terms[term_ids], margins).where(
            margins > threshold
        )

    def running_margins(
        self,
        margins: np.ndarray,
        kernel: SubsequenceKernel,
        weights: np.ndarray,
        bias: float,
    ) -> np.ndarray:
        """Return per-token margins. A toxic window counts once, replacing its first word's margin."""
        token_margins = margins[self.numbers]
        toxic_windows = self.windows(kernel, weights, bias, 0.0).peaks(token_margins)
        token_margins[toxic_windows.firsts] = toxic_windows.margins
        return token_margins

    def sizes(self) -> np.ndarray:
        """Return the length of each vocabulary word."""
        return np.fromiter(map(len, self.vocabulary), int, len(self.vocabulary))

    def evidence(self, token_margins: np.ndarray, text_count: int) -> np.ndarray:
        """Build per-text features: intercept, maximum margin, total toxicity and toxicity density."""
        max_margins = np.full(text_count, -1.0)
        np.maximum.at(max_margins, self.texts, np.minimum(token_margins, 1))
        toxicity = np.bincount(
            self.texts, np.clip(token_margins + 0.5, 0, 1), text_count
        )
        density = (
            100
            * toxicity
            / np.maximum(np.bincount(self.texts, minlength=text_count), 1)
        )
        return np.column_stack(
            [
                np.ones(text_count),
                max_margins,
                np.tanh(toxicity / 2),
                np.tanh(density * 2),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM (landmarks, coefficients and bias) with its logistic calibration weights."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column with the toxicity of each full text, from 0 to 1.

        Null and empty texts get the lowest score. Rows are scored independently, so duplicates get
        the same score. Other columns are passed through, and empty input returns no rows.
        """
        limit_arrow_batches(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(astuple(self))

        @arrow_udf("double")
        def score_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(pa.array, ToxicityModel(*broadcast_model.value)._scores(columns))

        return documents.withColumn("score", score_texts("text"))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        scored = self.score(
            documents.select(*alias_passthrough_columns(documents), "text")
        )
        return restore_passthrough_columns(scored.where(col("score") < threshold))

    @releasing_memory
    def _scores(self, columns: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        kernel, margin_cache = SubsequenceKernel(), {}
        weights = kernel.combination(self.landmarks, self.coefficients)
        for texts in iter_text_batches(columns, _BYTES_PER_BATCH):
            tokens = TokenizedTexts.of(texts)
            if len(margin_cache) > _WORD_CACHE_SIZE:
                # Evict the newest entries, since common words tend to be cached first.
                margin_cache = dict(islice(margin_cache.items(), _WORD_CACHE_SIZE // 2))
            uncached = [word for word in tokens.vocabulary if word not in margin_cache]
            margin_cache.update(
                zip(uncached, (kernel.products(uncached, weights) + self.bias).tolist())
            )
            margins = np.fromiter(map(margin_cache.get, tokens.vocabulary), float)
            token_margins = tokens.running_margins(margins, kernel, weights, self.bias)
            yield _sigmoid(
                tokens.evidence(token_margins, len(texts)) @ self.calibration
            )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    num_landmarks: int = NUM_LANDMARKS,
    rounds: int = TRAINING_ROUNDS,
    negatives_per_fit: int = NEGATIVES_PER_FIT,
) -> ToxicityModel:
    """Train on at most ``sample_rows`` full texts per class and ``sample_bytes`` in total.

    The SVM is refitted several times, each time adding the ``negatives_per_fit`` hardest clean
    sentences to the training set. Sentences in toxic texts are relabelled up to ``rounds`` times,
    stopping early if the labels converge.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null IDs and labels are ignored, and an ID
    with conflicting labels is treated as toxic. Training is skipped only if a class has no words
    (e.g. on empty input), in which case the returned model predicts every text as clean.
    """
    label = F.max((col("toxic").cast("int") > 0).cast("int")).alias("label")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(label)
        .dropna()
        .withColumn("draw", xxhash64("doc_id"))
    )
    labelled = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_per_label(doc_labels, sample_rows)), "doc_id"
    )
    tokens, is_toxic = _collect_sample(
        sample_within_byte_budget(labelled, sample_rows, sample_bytes)
    )
    model = _fit(tokens, is_toxic, num_landmarks, rounds, negatives_per_fit)
    del tokens
    release_memory()
    if not model.landmarks:
        return model
    # The minority class is oversampled, so correct the intercept to match the true class prior.
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    prior_shift = np.log(is_toxic.sum() / class_counts[1]) - np.log(
        (~is_toxic).sum() / class_counts[0]
    )
    return replace(model, calibration=model.calibration - [prior_shift, 0, 0, 0])


def _collect_sample(sample: DataFrame) -> tuple[TokenizedTexts, np.ndarray]:
    """Collect the sample to the driver and return its tokens and a mask of toxic texts."""
    table = sample.toArrow().sort_by("draw")
    return TokenizedTexts.of(table["text"].to_pylist()), table["label"].to_numpy() == 1


def _fit(
    tokens: TokenizedTexts,
    is_toxic: np.ndarray,
    num_landmarks: int,
    rounds: int,
    negatives_per_fit: int,
) -> ToxicityModel:
    in_toxic = is_toxic[tokens.texts]
    if in_toxic.all() or not in_toxic.any():
        return ToxicityModel([], np.zeros(0), -1.0, np.array([-10.0, 0, 0, 0]))
    kernel = SubsequenceKernel()
    toxic = tokens.among(in_toxic)
    clean = tokens.among(~in_toxic)
    positives = _select_positives(toxic, *_estimate_initial_margins(tokens, in_toxic))
    negatives = {}
    weights = kernel.combination(list(positives), np.ones(len(positives)))
    bias = 0.0
    margins = kernel.products(tokens.vocabulary, weights)
    for iteration in range(-_WORD_PASSES, rounds + 1):
        release_memory()
        # Relabel only after warming up on clean words, or the SVM would flag harmless sentences.
        if iteration > 0:
            phrases = toxic.windows(kernel, weights, bias, 0.0).peaks(
                margins[toxic.numbers]
            )
            previous_positives = positives
            positives = _select_positives(toxic, margins, phrases)
            if positives.keys() == previous_positives.keys():
                break
        hard_windows = _EMPTY_WINDOWS
        if iteration >= 0:
            hard_windows = clean.windows(kernel, weights, bias, _MINED_WINDOW_MARGIN)
        candidates = clean.worst_of_sentences(
            margins, hard_windows.peaks(margins[clean.numbers])
        )
        negatives |= _mine_hard_negatives(
            candidates, clean.uses(candidates), negatives, negatives_per_fit
        )
        negative_terms = np.array(list(negatives), object)
        hardest = negative_terms[np.argsort(-kernel.products(negative_terms, weights))]
        landmarks = [*islice(positives, max(num_landmarks // 2, 1)), *hardest][
            :num_landmarks
        ]
        bias, coefficients = fit_svm(kernel, landmarks, positives, negatives)
        weights = kernel.combination(landmarks, coefficients)
        margins = kernel.products(tokens.vocabulary, weights) + bias
    token_margins = tokens.running_margins(margins, kernel, weights, bias)
    calibration = _fit_logistic(tokens.evidence(token_margins, len(is_toxic)), is_toxic)
    return ToxicityModel(landmarks, coefficients, bias, calibration)


def fit_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    positives: Mapping[str, int],
    negatives: Mapping[str, int],
) -> tuple[float, np.ndarray]:
    """Fit an SVM to terms weighted by sentence count. Return the bias and landmark coefficients."""
    feature_map = nystrom_map(kernel.matrix(landmarks, landmarks))
    features = kernel.matrix([*positives, *negatives], landmarks) @ feature_map
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = _SVM_COST * np.append(
        list(positives.values()), np.sqrt(list(negatives.values()))
    )
    bias, *weights = _fit_linear_svm(features, labels, costs)
    return bias, feature_map @ weights


def _select_positives(
    toxic: TokenizedTexts, margins: np.ndarray, windows: WordWindows
) -> dict[str, int]:
    """Return the terms representing toxic sentences and their counts, most frequent first.

    A toxic text with no toxic sentence is probably mislabelled and is skipped. If that applies to
    every text, fall back to the highest-margin sentence of each.
    """
    candidates = toxic.worst_of_sentences(margins, windows)
    text_ids = toxic.texts[candidates.firsts]
    is_positive = candidates.margins > 0
    if not is_positive.any():
        order = np.lexsort((-candidates.margins, text_ids))
        is_positive[order[run_starts(text_ids[order])]] = True
    return dict(toxic.uses(candidates.where(is_positive)).most_common())


def _mine_hard_negatives(
    candidates: WordWindows, counts: Mapping[str, int], seen: Container[str], limit: int
) -> dict[str, int]:
    """Return counts for the ``limit`` highest-margin clean terms that are not in ``seen``."""
    ranked = dict.fromkeys(
        candidates.spellings[np.argsort(-candidates.margins, kind="stable")]
    )
    return {
        term: counts[term]
        for term in islice((t for t in ranked if t not in seen), limit)
    }


def _estimate_initial_margins(
    tokens: TokenizedTexts, in_toxic: np.ndarray
) -> tuple[np.ndarray, WordWindows]:
    """Estimate margins for all words, and for phrases indexed within the toxic texts' tokens."""
    word_counts = np.array(
        [_count_distinct_contexts(tokens, mask) for mask in (~in_toxic, in_toxic)]
    )
    margins = _score_stems(tokens.vocabulary, word_counts) - _MIN_STEM_LLR
    phrases = _find_toxic_phrases(
        tokens, in_toxic, margins < 0, word_counts.sum(axis=1, keepdims=True)
    )
    return margins, phrases._replace(firsts=in_toxic.cumsum()[phrases.firsts] - 1)


def _window_bounds(offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return each window's ``[start, end)`` token indices. Windows never cross text boundaries."""
    starts = np.arange(min(len(text_ids), _WINDOW_STARTS_PER_BATCH))
    max_ends = np.minimum(
        np.searchsorted(offsets, offsets[starts] + _MAX_WORD_CHARS, side="right") - 1,
        np.searchsorted(text_ids, text_ids[starts], side="right"),
    )
    counts = np.maximum(max_ends - starts - 1, 0)
    return np.array([starts.repeat(counts), ranges(starts + 2, counts)])


def _split_irregular_word(match: re.Match) -> str:
    joined = f"{match[0][0]}{match[1].replace(' ', '')}" if match[1] else match[0]
    if len(joined) <= _MAX_WORD_CHARS + 1:
        return joined
    step = _MAX_WORD_CHARS // 4
    return " ".join(
        joined[i : i + 2 * step] for i in range(0, len(joined) - step, step)
    )


def _count_distinct_contexts(tokens: TokenizedTexts, mask: np.ndarray) -> np.ndarray:
    """Count the distinct words preceding each word, so duplicated passages count once."""
    previous_ids = np.roll(tokens.numbers, 1).astype(np.int64)
    contexts = np.unique((previous_ids << 32 | tokens.numbers)[mask])
    return np.bincount(contexts & 0xFFFFFFFF, minlength=len(tokens.vocabulary))


def _score_stems(vocabulary: list[str], word_counts: np.ndarray) -> np.ndarray:
    """Return a log-likelihood ratio for each word.

    Greedily assigns the top stem's score to the words containing it, then excludes those words.
    """
    delimited = "".join(f"^{word}$" for word in vocabulary)
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_to_word = np.arange(len(vocabulary), dtype=np.int32).repeat(
        [len(w) + 2 for w in vocabulary]
    )
    totals = word_counts.sum(axis=1, keepdims=True)

    def compute_llr(stems: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        counts = np.array(
            [
                np.bincount(stems, class_counts[word_ids], 1)
                for class_counts in word_counts
            ]
        )
        return _toxic_log_likelihood_ratio(counts, totals)

    hashes, candidates = code_points, []
    for length in range(2, max(_STEM_LENGTHS) + 1):
        hashes = mixed(hashes[:-1], code_points[length - 1 :])
        if length in _STEM_LENGTHS:
            starts = np.flatnonzero(
                char_to_word[: len(hashes)] == char_to_word[length - 1 :]
            )
            stems = np.unique(hashes[starts], return_inverse=True)[1]
            significant = starts[
                compute_llr(stems, char_to_word[starts])[stems] >= _MIN_STEM_LLR
            ]
            candidates.append((hashes[significant], char_to_word[significant]))
    hashes, word_ids = map(np.concatenate, zip(*candidates))
    stems, word_scores = np.unique(hashes, return_inverse=True)[
        1
    ], _toxic_log_likelihood_ratio(word_counts, totals)
    while (stem_scores := compute_llr(stems, word_ids)).max() >= _MIN_STEM_LLR:
        assigned = np.isin(word_ids, word_ids[stems == stem_scores.argmax()])
        word_scores[word_ids[assigned]] = stem_scores.max()
        stems, word_ids = stems[~assigned], word_ids[~assigned]
    return word_scores


def _find_toxic_phrases(
    tokens: TokenizedTexts,
    in_toxic: np.ndarray,
    is_harmless: np.ndarray,
    totals: np.ndarray,
) -> WordWindows:
    """Find the shortest windows of harmless words in toxic texts that meet the LLR threshold."""
    offsets = np.append(0, tokens.sizes()[tokens.numbers].cumsum())
    eligible = is_harmless[tokens.numbers]
    previous_ids = np.roll(tokens.numbers, 1).astype(np.int64)
    starts = np.flatnonzero(eligible)
    results = [_EMPTY_WINDOWS]
    vocabulary = np.array(tokens.vocabulary, object)
    phrase_ids = tokens.numbers[starts].astype(np.int64)
    for num_words in range(2, _MAX_WORD_CHARS + 1):
        ends = np.minimum(starts + num_words, len(eligible)) - 1
        valid = (ends - starts == num_words - 1) & (
            tokens.texts[ends] == tokens.texts[starts]
        )
        valid &= eligible[ends] & (
            offsets[ends + 1] - offsets[starts] <= _MAX_WORD_CHARS
        )
        starts = starts[valid]
        keys = (phrase_ids << 32 | tokens.numbers[ends])[valid]
        _, first_indices, phrase_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        contexts, is_toxic = previous_ids[starts] << 32 | phrase_ids, in_toxic[starts]
        ids_by_class = (
            np.unique(contexts[mask]) & 0xFFFFFFFF for mask in (~is_toxic, is_toxic)
        )
        counts = np.array(
            [np.bincount(ids, minlength=len(first_indices)) for ids in ids_by_class]
        )
        margins = _toxic_log_likelihood_ratio(counts, totals) - _MIN_STEM_LLR
        selected = (significant := margins >= 0)[phrase_ids] & is_toxic
        phrase_words = vocabulary[
            tokens.numbers[starts[selected][:, None] + np.arange(num_words)]
        ]
        terms = np.array(list(map("".join, phrase_words)), object)
        lengths = np.full(len(terms), num_words)
        results.append(
            WordWindows(starts[selected], lengths, terms, margins[phrase_ids[selected]])
        )
        # Extend a phrase only if it could meet the threshold with no occurrences in clean texts.
        can_qualify = counts[1] * np.log(totals.sum() / totals[1]) >= _MIN_STEM_LLR
        should_extend = (can_qualify & ~significant)[phrase_ids]
        starts = starts[should_extend]
        phrase_ids = phrase_ids[should_extend]
    return WordWindows(*map(np.concatenate, zip(*results)))


def _toxic_log_likelihood_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of clean and toxic counts, or 0 if the rate ratio is too low."""
    expected = counts.sum(axis=0) * totals / totals.sum()
    llr = (counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))).sum(
        axis=0
    )
    clean_rate, toxic_rate = counts / totals
    return llr * (toxic_rate >= _MIN_STEM_RATE_RATIO * clean_rate)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a squared-hinge linear SVM with damped Newton steps and return ``[bias, *weights]``."""
    rows = np.column_stack([np.ones(len(labels)), features]) * labels[:, None]

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - rows @ weights, 0) ** 2

    weights = np.zeros(rows.shape[1])
    while True:
        active = rows @ weights < 1
        weighted = rows[active].T * costs[active]
        target = np.linalg.solve(
            weighted @ rows[active] + np.eye(len(weights)), weighted.sum(axis=1)
        )
        updated = min(
            (weights + (target - weights) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if loss(updated) > 0.999 * loss(weights):
            return updated
        weights = updated


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression.

    All weights except the intercept are kept non-negative, so an insult cannot lower a score.
    """
    weights, ridge = np.zeros(features.shape[1]), 0.1
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - ridge * weights
        )
    feasible = np.append(True, weights[1:] >= 0)
    return weights if feasible.all() else _fit_logistic(features * feasible, labels)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
