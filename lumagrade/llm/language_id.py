"""Language identification with string kernels (Ionescu, Popescu and Cahill, 2014).

The *spectrum* of a text is the set of its byte n-grams up to a maximum length. The kernel of two texts is the
number of n-grams they share, divided by the geometric mean of their spectrum sizes. A one-vs-rest ridge regression
per language is fitted on the kernel values against a few hundred *landmark* texts (Nyström's
method; Williams and Seeger, 2001).

A batch's kernel matrix is the product of two presence matrices, and multiplying it by the coefficients gives the
scores. Precomputing the product of the last two factors leaves one thin matrix multiplication per batch,
regardless of the number of landmarks.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from lumagrade.llm.arrays import TextBuffer, read_uint64_windows, find_run_offsets
from lumagrade.llm.corpus import Batches, map_batches, map_blocks, stored
from lumagrade.runtime import collect_at_most, ensure_parallelism
from lumagrade.sources.filesystem import read_bytes, write_bytes
from lumagrade.sources.outputs import (
    commit,
    get_latest_version,
    get_next_version_folder,
)

UNDETERMINED = "und"

_MODEL_FILE = "weights.npz"
_MAX_LANGUAGES = 1000
_MAX_MODEL_BYTES = 512 << 20
_MAX_FITTING_TASKS = 32
_TEXTS_PER_BATCH = 64
_BYTES_PER_BATCH = 1 << 20
_NGRAMS_PER_BATCH = 4096
# Texts up to this many bytes are preferred as landmarks, which keeps the model small.
_SHORT_TEXT = 8192
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
# Weights are quantized to multiples of this, so sums are exact and scores do not depend on batch composition.
_WEIGHT_UNIT = 2.0**-32


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear language classifier over byte n-grams.

    ``strings`` holds the landmarks' sorted n-grams. Each has a row in ``weights`` that combines, per language,
    the coefficients of the landmarks containing it.
    """

    languages: list[str]
    longest: int
    strings: np.ndarray
    weights: np.ndarray


def train_language_classifier(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    n_landmarks: int = 512,
    longest: int = 4,
    reg_param: float = 0.1,
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` columns, using lowercased n-grams of up to ``longest`` bytes.

    The model is fitted on a hash-based sample of at most ``max_examples`` full texts, with an equal quota per
    language. The first ``n_landmarks`` of these become the landmarks. Duplicate texts count once.
    Rows with a null ``lang``, or whose text is null or has no letters, are skipped. If no rows remain,
    the classifier has no languages. Other columns are ignored.
    """
    if not 1 <= longest <= 7 or min(max_examples, n_landmarks) < 1 or reg_param <= 0:
        raise ValueError(
            "longest must be 1 to 7, and max_examples, n_landmarks and ridge positive"
        )
    examples_df, samples_by_lang = _sample_per_language(labelled_df, max_examples)
    languages = list(samples_by_lang)
    if not languages:
        return LanguageClassifier(
            [], longest, np.empty(0, np.uint64), np.empty((0, 0), np.float32)
        )
    landmarks = _select_landmarks(
        examples_df, samples_by_lang, math.ceil(n_landmarks / len(languages)), longest
    )

    spark = labelled_df.sparkSession
    accumulate_fn = partial(
        _accumulate_normal_equations,
        spark.sparkContext.broadcast(landmarks),
        languages,
        longest,
    )
    partitioned_df = examples_df.repartition(
        min(spark.sparkContext.defaultParallelism, _MAX_FITTING_TASKS)
    )
    partial_sums = map_batches(
        partitioned_df.sortWithinPartitions("lang", "key"), accumulate_fn, "sums binary"
    ).toArrow()["sums"]
    landmark_kernel = np.vstack(
        [_compute_kernel_matrix(spectra, landmarks) for spectra in landmarks]
    )
    sums = sum(np.frombuffer(part.as_buffer()) for part in partial_sums).reshape(
        len(landmark_kernel), -1
    )
    gram_matrix, rhs = np.hsplit(sums, [len(landmark_kernel)])
    coefficients = (
        np.linalg.pinv(gram_matrix + reg_param * landmark_kernel, 1e-12, hermitian=True)
        @ rhs
    )
    return LanguageClassifier(
        languages, longest, *_compute_ngram_weights(landmarks, coefficients)
    )


def identify_languages(docs_df: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Predict each document's language. Return ``doc_id``, ``lang_pred`` and its ``score``, clipped to [0, 1].

    Predictions depend only on the full text, and ties are broken alphabetically. Texts that are null or have
    no letters get ``und`` and 0, as do all texts if the classifier has no languages. Rows are scored independently,
    so duplicate rows and null ids pass through. Other columns are ignored, and empty input gives empty output.
    """
    identify_fn = partial(
        _identify_block, docs_df.sparkSession.sparkContext.broadcast(classifier)
    )
    texts_df = ensure_parallelism(
        docs_df.select(col("doc_id").cast("long"), _valid_utf8_text())
    )
    return map_blocks(
        texts_df, identify_fn, "doc_id long, lang_pred string, score double"
    )


def save_language_classifier(
    spark: SparkSession, path: str, classifier: LanguageClassifier
) -> None:
    """Save the classifier as the next version at ``path``, for later use on unlabelled corpora."""
    np.savez(
        buffer := io.BytesIO(), strings=classifier.strings, weights=classifier.weights
    )
    folder = get_next_version_folder(spark, path)
    write_bytes(spark, f"{folder}/{_MODEL_FILE}", buffer.getvalue())
    commit(
        spark,
        folder,
        {"languages": classifier.languages, "longest": classifier.longest},
    )


def load_language_classifier(spark: SparkSession, path: str) -> LanguageClassifier:
    """Load the latest classifier saved at ``path``. Its scores are bit-identical to the original's."""
    if (
        version := get_latest_version(spark, path)
    ) is None or "languages" not in version.facts:
        raise FileNotFoundError(f"no language classifier was saved at {path}")
    arrays = np.load(io.BytesIO(read_bytes(spark, f"{version.folder}/{_MODEL_FILE}")))
    return LanguageClassifier(**version.facts, **arrays)


class _Spectra:
    """Byte n-gram spectra for a small batch of texts.

    ``strings`` holds the distinct n-grams, ``present`` is the n-gram-by-text presence matrix, and ``norms``
    holds the square root of each spectrum's size.

    An n-gram is encoded as an integer: a leading 1 bit followed by its bytes. Sorting a text's longest n-grams
    also sorts their prefixes, so one sort is enough to deduplicate n-grams of every length.
    """

    def __init__(self, texts: pa.Array, longest: int):
        lowercased = TextBuffer(pc.utf8_lower(texts))
        padded = np.insert(
            lowercased.values, np.repeat(lowercased.bounds[1:], longest - 1), _PAD_BYTE
        )
        sizes = np.diff(lowercased.bounds) + longest - 1
        windows = read_uint64_windows(padded)
        window_text_ids = np.repeat(np.arange(len(texts), dtype=np.uint8), sizes)
        keys = np.empty(0, np.uint64)
        for start in range(0, len(padded), _BYTES_PER_BATCH):
            chunk = slice(start, start + _BYTES_PER_BATCH)
            chunk_keys = (
                window_text_ids[chunk].astype(np.uint64) << 8 * longest
                | windows[chunk].byteswap() >> 64 - 8 * longest
            )
            keys = _deduplicate_sorted(
                np.sort(np.append(keys, chunk_keys[padded[chunk] != _PAD_BYTE]))
            )

        text_id_arrays, ngram_arrays = [], []
        for bits in range(8 * longest, 0, -8):
            valid_keys = keys[keys.astype(np.uint8) != _PAD_BYTE]
            text_id_arrays.append((valid_keys >> bits).astype(np.uint8))
            ngram_arrays.append(valid_keys & (1 << bits) - 1 | 1 << bits)
            keys = _deduplicate_sorted(keys >> 8)
        text_ids = np.concatenate(text_id_arrays)
        ngram_ids, self.strings = pd.factorize(
            np.concatenate(ngram_arrays), size_hint=_NGRAMS_PER_BATCH
        )
        self.present = np.zeros((len(self.strings), len(texts)), bool)
        self.present.ravel()[ngram_ids * len(texts) + text_ids] = True
        self.norms = np.sqrt(np.bincount(text_ids, minlength=len(texts)))


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(find_run_offsets(sorted_values)[:-1])


def _iter_spectra(texts: pa.Array, longest: int) -> Iterator[_Spectra]:
    return (
        _Spectra(texts[start : start + _TEXTS_PER_BATCH], longest)
        for start in range(0, len(texts), _TEXTS_PER_BATCH)
    )


def _chunked_matmul(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
    dtype: type,
) -> np.ndarray:
    """Compute ``left[left_indices].T @ right[right_indices]`` in chunks of a few thousand rows."""
    result = np.zeros((left.shape[1], right.shape[1]))
    for start in range(0, len(left_indices), _NGRAMS_PER_BATCH):
        chunk = slice(start, start + _NGRAMS_PER_BATCH)
        result += left.take(left_indices[chunk], axis=0).T.astype(dtype) @ right.take(
            right_indices[chunk], axis=0
        ).astype(dtype)
    return result


def _compute_kernel_matrix(
    spectra: _Spectra, landmarks: Sequence[_Spectra]
) -> np.ndarray:
    """Compute the kernel matrix, with one row per text and one column per landmark."""
    kernel_blocks = []
    for landmark_spectra in landmarks:
        _, left_indices, right_indices = np.intersect1d(
            spectra.strings,
            landmark_spectra.strings,
            assume_unique=True,
            return_indices=True,
        )
        shared_counts = _chunked_matmul(
            spectra.present,
            left_indices,
            landmark_spectra.present,
            right_indices,
            np.float32,
        )
        kernel_blocks.append(
            shared_counts / np.outer(spectra.norms, landmark_spectra.norms)
        )
    return np.hstack(kernel_blocks)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string")).alias("text")


def _lookup_by_language(values: dict[str, int]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values()))).cast(
        "map<string, long>"
    )[col("lang")]


def _sample_per_language(
    labelled_df: DataFrame, max_examples: int
) -> tuple[DataFrame, dict[str, list[Row]]]:
    """Sample the distinct texts with the smallest hashes in each language.

    Return the sample and, per language, its ``key`` and ``n_bytes`` rows. An approximate distinct count sets
    a hash threshold for each language, so texts above it are never shuffled.
    """
    valid_df = labelled_df.select(col("lang").cast("string"), _valid_utf8_text()).where(
        r"text RLIKE '\\p{L}'"
    )
    keyed_df = valid_df.where("lang IS NOT NULL").withColumn(
        "key", shiftrightunsigned(xxhash64("lang", "text"), 2)
    )
    approx_counts_df = keyed_df.groupBy("lang").agg(approx_count_distinct("key"))
    counts_by_lang = dict(
        collect_at_most(approx_counts_df, _MAX_LANGUAGES, "languages")
    )
    quota = max(1, max_examples // max(1, len(counts_by_lang)))
    oversample_size = quota * 5 // 4 + 32
    thresholds = {
        lang: 2**62 * oversample_size // max(count, oversample_size)
        for lang, count in counts_by_lang.items()
    }
    candidates_df = stored(
        keyed_df.where(col("key") < _lookup_by_language(thresholds)).distinct()
    )
    metadata_df = candidates_df.select(
        "lang", "key", octet_length("text").alias("n_bytes")
    )
    candidate_rows = sorted(
        collect_at_most(
            metadata_df, 4 * oversample_size * len(counts_by_lang), "sampled texts"
        )
    )
    samples_by_lang = {
        lang: list(rows)[:quota]
        for lang, rows in groupby(candidate_rows, lambda row: row.lang)
    }
    max_key = _lookup_by_language(
        {lang: rows[-1].key for lang, rows in samples_by_lang.items()}
    )
    return candidates_df.where(col("key") <= max_key), samples_by_lang


def _select_landmarks(
    examples_df: DataFrame,
    samples_by_lang: dict[str, list[Row]],
    n_per_lang: int,
    longest: int,
) -> list[_Spectra]:
    ranked_samples = (
        sorted(rows, key=lambda row: max(row.n_bytes, _SHORT_TEXT))
        for rows in samples_by_lang.values()
    )
    selected_rows = [row for rows in ranked_samples for row in rows[:n_per_lang]]
    _check_model_size(sum(row.n_bytes for row in selected_rows))
    landmark_table = examples_df.where(
        f"key IN ({', '.join(str(row.key) for row in selected_rows)})"
    ).toArrow()
    sorted_texts = landmark_table.sort_by(
        [("lang", "ascending"), ("key", "ascending")]
    )["text"].combine_chunks()
    landmarks = list(_iter_spectra(sorted_texts, longest))
    _check_model_size(
        sum(spectra.present.nbytes + spectra.strings.nbytes for spectra in landmarks)
    )
    return landmarks


def _check_model_size(n_bytes: int) -> None:
    if n_bytes > _MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_bytes} bytes are too many to send to every task; take fewer landmarks"
        )


def _accumulate_normal_equations(
    landmarks: Broadcast, languages: list[str], longest: int, batches: Batches
) -> Iterator[dict]:
    """Yield one partition's partial sums of ``K'K`` and ``K'Y``, where Y holds the one-hot language labels."""
    sums = None
    for batch in batches:
        kernel_matrix = np.vstack(
            [
                _compute_kernel_matrix(spectra, landmarks.value)
                for spectra in _iter_spectra(batch["text"], longest)
            ]
        )
        targets = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
            :, None
        ] == np.arange(len(languages))
        sums = kernel_matrix.T @ np.c_[kernel_matrix, targets] + (
            0 if sums is None else sums
        )
    if sums is not None:
        yield {"sums": [sums.tobytes()]}


def _compute_ngram_weights(
    landmarks: list[_Spectra], coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' sorted n-grams and their weights: the normalized presence matrix times the coefficients."""
    ngrams = _deduplicate_sorted(
        np.sort(np.concatenate([spectra.strings for spectra in landmarks]))
    )
    n_landmarks, n_languages = coefficients.shape
    _check_model_size(len(ngrams) * (8 + 4 * n_languages))
    weights = np.zeros((len(ngrams), n_languages), np.float32)
    for spectra, batch_coefficients in zip(
        landmarks,
        np.split(coefficients, range(_TEXTS_PER_BATCH, n_landmarks, _TEXTS_PER_BATCH)),
    ):
        weights[
            np.searchsorted(ngrams, spectra.strings)
        ] += spectra.present @ np.float32(batch_coefficients / spectra.norms[:, None])
    return ngrams, np.rint(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT


def _identify_block(classifier: Broadcast, block: pa.RecordBatch) -> dict:
    model = classifier.value
    has_letter = (
        pc.match_substring_regex(block["text"], r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    valid_indices = np.flatnonzero(has_letter & bool(model.languages))
    predictions = np.full(len(block), len(model.languages))
    best_scores = np.zeros(len(block))
    if len(valid_indices):
        batches = _iter_spectra(block["text"].take(valid_indices), model.longest)
        scores = np.vstack([_scores(model, spectra) for spectra in batches])
        predictions[valid_indices], best_scores[valid_indices] = scores.argmax(
            axis=1
        ), scores.max(axis=1).clip(0, 1)
    labels = pa.array([*model.languages, UNDETERMINED])
    return {
        "doc_id": block["doc_id"],
        "lang_pred": labels.take(predictions),
        "score": best_scores,
    }


def _scores(model: LanguageClassifier, spectra: _Spectra) -> np.ndarray:
    model_indices = np.searchsorted(model.strings, spectra.strings)
    matched_indices = np.flatnonzero(
        model.strings.take(model_indices, mode="clip") == spectra.strings
    )
    return (
        _chunked_matmul(
            spectra.present,
            matched_indices,
            model.weights,
            model_indices[matched_indices],
            np.float64,
        )
        / spectra.norms[:, None]
    )
