"""Document quality scoring with a k-nearest-neighbours classifier.

The features are hashed words and word shapes, which encode a word's character classes and whether
it repeats. Word shapes generalise across languages and topics. Latent semantic analysis, fitted on
the labelled examples, reduces the TF-IDF weights to a few dimensions. The example vectors are
broadcast and documents are compared against all of them in blocks, so the corpus is not shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from orderlens.llm.batches import map_texts, matrix_to_list_array, share
from orderlens.llm.words import WordBatch, run_indices, mix64, to_utf8_bytes

MAX_EXAMPLES = 8192
DIMENSIONS = 48
NEIGHBOURS = 7
MIN_SCORE = 0.7

HASHED_WORD_TERMS = 768
PHRASE_WORDS = 4
BLOCK_PRODUCTS = 1 << 19
# Cosine similarities this close differ only by floating-point error, so they count as ties.
TIE_TOLERANCE = 1e-9

# A word shape has one bit for each of these character classes, and two for repetition.
CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
WORD_SHAPE_TERMS = 4 << len(CHARACTER_KINDS)
_KIND_BITS = np.array(
    [
        sum(1 << bit for bit, kind in enumerate(CHARACTER_KINDS) if chr(code) in kind)
        for code in range(256)
    ],
    np.uint8,
)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Build a document-term matrix over the full texts: shape counts, then hashed word counts."""
    words = WordBatch.split(to_utf8_bytes(texts))
    doc_index = run_indices(words.counts)
    salt = mix64(doc_index.astype(np.uint64))
    salted_hashes = words.hashes ^ salt
    repeats_previous = np.zeros(len(doc_index), bool)
    repeats_previous[1:] = salted_hashes[1:] == salted_hashes[:-1]
    ngram_hashes = words.windows(PHRASE_WORDS) ^ salt
    _, ngram_index, ngram_counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )

    char_classes = np.bitwise_or.reduceat(_KIND_BITS[words.data], words.starts).astype(
        np.int64
    )
    shape_terms = (
        4 * char_classes + 2 * repeats_previous + (ngram_counts[ngram_index] > 1)
    )
    word_terms = WORD_SHAPE_TERMS + (
        words.hashes % np.uint64(HASHED_WORD_TERMS)
    ).astype(np.int64)
    num_terms = WORD_SHAPE_TERMS + HASHED_WORD_TERMS
    indices = np.concatenate(
        [doc_index * num_terms + shape_terms, doc_index * num_terms + word_terms]
    )
    return np.bincount(indices, minlength=len(texts) * num_terms).reshape(
        len(texts), num_terms
    )


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection: each term's inverse document frequency and the top singular vectors."""

    idf: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, dimensions: int) -> LatentSpace:
        """Fit a projection with at most `dimensions` components to a document-term matrix."""
        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        gram_matrix = sum(
            weights.T @ weights for weights in _iter_tfidf_weights(counts, idf)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        return cls(
            idf, eigenvectors[:, eigenvalues > TIE_TOLERANCE][:, -dimensions:].copy()
        )

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Project each row of term counts to a unit vector in the latent space."""
        blocks = [
            weights @ self.axes for weights in _iter_tfidf_weights(counts, self.idf)
        ]
        return _normalize_rows(np.vstack(blocks))


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's nearest examples.

    Examples tied with the k-th neighbour are included. The score is 0.5 if no example has a
    positive cosine similarity.
    """
    scores = np.full(len(vectors), 0.5)
    if not len(examples):
        return scores
    kth = max(len(examples) - num_neighbours, 0)
    block_rows = max(1, BLOCK_PRODUCTS // len(examples))
    for start in range(0, len(vectors), block_rows):
        similarities = vectors[start : start + block_rows] @ examples.T
        threshold = np.partition(similarities, kth, axis=1)[:, [kth]] - TIE_TOLERANCE
        neighbour_indices = np.flatnonzero(
            similarities >= np.maximum(threshold, TIE_TOLERANCE)
        )
        row, example = np.divmod(neighbour_indices, len(examples))
        weights = similarities[row, example]
        weight_sum = np.bincount(row, weights, len(similarities))
        positive_sum = np.bincount(row, weights * labels[example], len(similarities))
        np.divide(
            positive_sum,
            weight_sum,
            out=scores[start : start + block_rows],
            where=weight_sum > 0,
        )
    return scores


class QualityClassifier:
    """A k-NN classifier trained on documents labelled 0 (poor) or 1 (good) in `labels`.

    Training uses at most `max_examples` documents, sampled by a hash of the id. This bounds the
    data collected and broadcast, and the dot products per document. Null ids, other label values
    and labels without a matching document are ignored, and duplicate rows count once.

    Other columns are ignored. With no training examples (e.g. empty tables), no text has any
    neighbours.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ):
        texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        labels_df = labels.select(
            col(id_col).alias("id"), col(label_col).alias("label")
        )
        counts, train_labels = _collect_training_examples(
            texts_df, labels_df, max_examples
        )
        space = LatentSpace.fit(counts, dimensions)
        self._model = share(
            docs.sparkSession, (space, space.vectors(counts), train_labels)
        )

    def score(self, text: Column, num_neighbours: int = NEIGHBOURS) -> Column:
        """Score each full text from 0 (poor) to 1 (good). The score depends only on the text.

        A null text, or one without words, scores 0. A text with no similar example scores 0.5.
        """
        model = self._model

        def score_quality(texts: pa.Array) -> np.ndarray:
            space, examples, labels = model.value
            counts = term_counts(texts)
            return predict_knn(
                space.vectors(counts), examples, labels, num_neighbours
            ) * counts.any(axis=1)

        return map_texts(score_quality, "double", text)


def _collect_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the term counts and labels of at most `limit` labelled texts to the driver."""

    def count_terms(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(term_counts(batch).astype(np.int32))

    sort_keys = [xxhash64("id"), "id", "label"]
    doc_ids = texts_df.select("id").distinct()
    valid_labels = (
        labels_df.filter(col("label").isin(0, 1)).distinct().join(doc_ids, "id")
    )
    sampled = texts_df.join(
        broadcast(valid_labels.orderBy(*sort_keys).limit(limit)), "id"
    )
    counts = map_texts(count_terms, "array<int>", col("text")).alias("counts")
    examples = sampled.select("id", "label", counts).distinct()
    table = examples.orderBy(*sort_keys, "counts").limit(limit).toArrow()
    matrix = table["counts"].combine_chunks().flatten().to_numpy()
    return (
        matrix.reshape(-1, WORD_SHAPE_TERMS + HASHED_WORD_TERMS),
        table["label"].to_numpy(),
    )


def _iter_tfidf_weights(counts: np.ndarray, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Yield sublinear TF-IDF weights in row blocks, weighting shapes twice as much as words."""
    for block in np.array_split(counts, counts.size // BLOCK_PRODUCTS + 1):
        shape_weights, word_weights = np.hsplit(
            np.sqrt(block) * idf, [WORD_SHAPE_TERMS]
        )
        yield np.hstack(
            [2 * _normalize_rows(shape_weights), _normalize_rows(word_weights)]
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > TIE_TOLERANCE, norms, np.inf)
