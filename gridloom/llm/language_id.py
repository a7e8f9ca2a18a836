"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams.
The prediction is the language whose codeword has the lowest loss, with each bit weighted by its
reliability for that language (Escalera, Pujol and Radeva 2010). Codewords are far apart in Hamming
distance, so a few bit errors are corrected. If the top two languages score about the same, the
text is flagged as ambiguous.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.arrays import run_starts, sliced_udf, iter_slices
from gridloom.llm.documents import sanitize_text
from gridloom.llm.skew import count_partitions
from gridloom.scratch import temporary_tables

UNDETERMINED = "und"
# Capped because codeword selection compares all pairs and labels are collected to the driver.
MAX_LANGUAGES = 1000
MIN_EXAMPLES_PER_LANGUAGE = 10
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
# N-grams of long texts are counted in chunks of this many characters.
STRIDE_CHARS = 1 << 19

LEARNING_RATE = 2.0
EXAMPLES_PER_TASK = 1500
# Small samples are trained for multiple epochs to reach this many steps.
MIN_STEPS = 3000
# Each text is augmented with a snippet of up to this length; otherwise short texts classify poorly.
SNIPPET_CHARS = 100

Features = tuple[np.ndarray, np.ndarray]


def _count_ngrams(text: str, n_starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct hashes and counts of n-grams starting in the first ``n_starts`` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    grams = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        grams.append(hashes[:n_starts])
    grams = np.sort(np.concatenate(grams) >> (32 - FEATURE_BITS))
    starts = run_starts(grams)
    return grams[starts].astype(np.intp), np.diff(starts, append=len(grams))


def ngram_features(text: str, stride: int = STRIDE_CHARS) -> Features:
    """Return the full text's n-gram hashes and the square roots of their relative frequencies."""
    padded = f" {unicodedata.normalize('NFC', text).lower()} "
    chunk_size = stride + MAX_NGRAM_LENGTH - 1
    hashes, counts = _count_ngrams(padded[:chunk_size], stride)
    for start in range(stride, len(padded), stride):
        chunk_hashes, chunk_counts = _count_ngrams(
            padded[start : start + chunk_size], stride
        )
        totals = np.bincount(
            np.append(hashes, chunk_hashes), np.append(counts, chunk_counts)
        )
        hashes = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return hashes, np.sqrt(counts / counts.sum(), dtype=np.float32)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of -1 and 1 values per language.

    Uses the exhaustive code for up to six languages, otherwise the best of 100 random codes.
    """
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.resize([-1.0, 1.0], n_languages)[:, None].repeat(
        int(10 * np.log2(n_languages)), 1
    )
    rng = np.random.default_rng(0)
    pairs = np.triu_indices(n_languages, 1)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(codes, key=lambda code: (code @ code.T)[pairs].max())


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on error-correcting output codes.

    ``weights`` has shape (features, bits); ``code`` and ``reliability`` are (languages, bits).
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, features: Features) -> np.ndarray:
        """Return the raw margin of each bit's classifier."""
        hashes, values = features
        return values @ self.weights.take(hashes, axis=0)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to per-language probabilities using loss-weighted decoding."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Two codewords differ in about half their bits, so the loss difference is half the log odds.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()


def _iter_training_examples(
    sample: pa.Table, languages: tuple[str, ...]
) -> Iterator[list[tuple[Features, int]]]:
    """Yield batches of (features, label index) pairs for full texts and random snippets."""
    rng = np.random.default_rng(0)
    label_to_index = {name: i for i, name in enumerate(languages)}
    for batch in sample.sort_by("shuffle").combine_chunks().to_batches():
        for row_slice in iter_slices(batch["text"]):
            examples = []
            for row in batch[row_slice].to_pylist():
                length = rng.integers(SNIPPET_CHARS // 10, SNIPPET_CHARS)
                start = rng.integers(max(1, len(row["text"]) - length))
                texts = (row["text"], row["text"][start : start + length])
                examples += [
                    (ngram_features(text), label_to_index[row["lang"]])
                    for text in texts
                ]
            yield examples


def _fit_weights(sample: pa.Table, model: LanguageModel, n_epochs: int) -> np.ndarray:
    """Fit all bit classifiers at once by stochastic gradient descent on the logistic loss."""
    weights = model.weights.copy()
    for examples in _iter_training_examples(sample, model.languages):
        for (hashes, values), label in examples * n_epochs:
            active_weights = weights.take(hashes, axis=0)
            targets = model.code[label]
            steps = (
                LEARNING_RATE
                * targets
                * np.exp(-np.logaddexp(0, targets * (values @ active_weights)))
            )
            weights[hashes] = active_weights + np.outer(
                values, steps.astype(np.float32)
            )
    return weights


def _count_correct_bits(sample: pa.Table, model: LanguageModel) -> np.ndarray:
    correct_counts = np.zeros(model.code.shape, np.float32)
    for examples in _iter_training_examples(sample, model.languages):
        for features, label in examples:
            correct_counts[label] += model.margins(features) * model.code[label] > 0
    return correct_counts


def _sum_over_tasks(
    sample: DataFrame, n_tasks: int, compute: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Apply ``compute`` to each of ``n_tasks`` sample partitions and sum the flattened results."""
    partitioned = sample.withColumn("task", F.col("place") % n_tasks)
    results = partitioned.groupBy("task").applyInArrow(
        lambda partition: pa.table({"array": [compute(partition).tobytes()]}),
        "array binary",
    )
    return sum(
        np.frombuffer(array, np.float32) for (array,) in sorted(results.collect())
    )


def _stratified_sample(
    labelled: DataFrame, lang_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language, by hash before any shuffle."""
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, n in lang_counts.items()
            for item in (lang, 1.25 * max_per_language / n)
        )
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    candidates = labelled.filter(uniform_hash < fractions[F.col("lang")]).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(uniform_hash, "text")
    )
    sample = candidates.withColumn("place", row_number).filter(
        F.col("place") <= max_per_language
    )
    return sample.withColumn("shuffle", F.xxhash64("lang", "text"))


def fit_language_model(docs: DataFrame, max_examples: int = 6000) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    The training sample has at most ``max_examples`` full texts, split evenly across languages, or
    ten per language if that is more. Each task trains on one partition of the sample, and the
    weights are averaged. If no row qualifies, the model has no languages. More than 1,000 distinct
    labels raise ``ValueError``.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    lang_counts = dict(counts_df.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct labels")

    code = build_codewords(len(lang_counts))
    initial_model = LanguageModel(
        tuple(lang_counts),
        code,
        np.zeros((1 << FEATURE_BITS, code.shape[1]), np.float32),
        abs(code),
    )
    if len(lang_counts) < 2:
        return initial_model
    with temporary_tables(docs.sparkSession) as store:
        max_per_language = max(
            MIN_EXAMPLES_PER_LANGUAGE, max_examples // len(lang_counts)
        )
        sample = store(_stratified_sample(labelled, lang_counts, max_per_language))
        n_examples = sample.count()
        n_tasks = count_partitions(n_examples, EXAMPLES_PER_TASK)
        n_epochs = count_partitions(MIN_STEPS, n_examples)
        sum_over_sample = partial(_sum_over_tasks, sample, n_tasks)
        weights = sum_over_sample(
            lambda partition: _fit_weights(partition, initial_model, n_epochs)
        )
        model = replace(
            initial_model,
            weights=weights.reshape(initial_model.weights.shape) / n_tasks,
        )
        correct_counts = 1 + sum_over_sample(
            lambda partition: _count_correct_bits(partition, model)
        )
    correct_counts = correct_counts.reshape(code.shape)
    return replace(
        model, reliability=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def _predict_language(model: LanguageModel, min_score_gap: float) -> Column:
    def predict(text: str) -> tuple[str, float, bool]:
        if not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not model.languages:
            return UNDETERMINED, 0.0, False
        probs = model.probabilities(model.margins(ngram_features(text)))
        *_, second_best, best = sorted([0.0, *probs.tolist()])
        return model.languages[probs.argmax()], best, best - second_best < min_score_gap

    return sliced_udf(
        lambda texts: pa.array(map(predict, texts.to_pylist()), PREDICTION_TYPE),
        "lang_pred string, score double, ambiguous boolean",
    )(sanitize_text())


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, based only on each row's full text.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Exact ties go
    to the first language in code point order. A text that is null or has no letters is labelled
    ``und``, scores 0 and is ambiguous. A model with no languages labels all other texts ``und``
    too, but does not flag them. All rows are preserved, including duplicates, and empty input
    gives empty output.
    """
    prediction = _predict_language(model, min_score_gap)
    return docs.withColumns({name: prediction[name] for name in PREDICTION_TYPE.names})


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.05
) -> DataFrame:
    """Filter out rows that ``identify_language`` flags as ambiguous, without adding columns."""
    return docs.filter(~_predict_language(model, min_score_gap)["ambiguous"])
