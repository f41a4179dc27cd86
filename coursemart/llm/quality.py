"""Quality scoring by k-nearest-neighbour vote of labelled documents in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from coursemart.llm.batches import Bytes, Terms, build_translation_table, sum_segments
from coursemart.llm.documents import sample_labelled_texts
from coursemart.llm.workers import model_column, with_struct_fields

_WORD_BUCKETS = 1536
_SHAPE_BUCKETS = 509
_MARKS = 3
_NUM_FEATURES = _WORD_BUCKETS + _SHAPE_BUCKETS + _MARKS
_TEXTS_PER_BLOCK = 256

# Weight votes by cosine similarity to this power so a few close examples outweigh many distant ones.
_SHARPNESS = 16


def _char_shape(char: str) -> str:
    return (
        "A"
        if char.isupper()
        else "a" if char.islower() else "0" if char.isdigit() else char
    )


_SHAPE_TABLE = build_translation_table(_char_shape, beyond_ascii="a")


def _compute_term_frequencies(terms: Terms, n_buckets: int) -> np.ndarray:
    flat_idx = terms.owners * n_buckets + (terms.hashes % np.uint64(n_buckets)).astype(
        np.int64
    )
    counts = np.bincount(flat_idx, minlength=len(terms.counts) * n_buckets).reshape(
        -1, n_buckets
    )
    return counts / terms.counts.clip(1)[:, None]


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed terms.

    Features cover words, word shapes such as 'Aa,' or 'A!!', and three heuristics: the rate of
    consecutive duplicate words, the rate of repeated trigrams, and whether the text has no words.
    """
    words = Terms.words(texts)
    shapes = Terms.between_spaces(
        Bytes.of(texts).translate(_SHAPE_TABLE).squeeze(b"Aa0")
    )
    trigrams = words.ngrams(3)
    heuristics = [
        sum_segments(words.doubled(), words.offsets) / words.counts.clip(1),
        (trigrams.counts - trigrams.distinct().counts) / trigrams.counts.clip(1),
        words.counts == 0,
    ]
    features = [
        _compute_term_frequencies(words, _WORD_BUCKETS),
        _compute_term_frequencies(shapes, _SHAPE_BUCKETS),
        *heuristics,
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32)


def _pack_term_vectors(texts: pa.Array) -> dict:
    return {
        "vector": [
            vector.tobytes()
            for vector in compute_term_vectors(texts).astype(np.float16)
        ]
    }


def fit_latent_basis(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using fixed-seed subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_FEATURES, dimensions + 16), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(vectors.T @ (vectors @ basis)).Q
    return basis @ np.linalg.svd(vectors @ basis, full_matrices=False).Vh[:dimensions].T


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-3)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: a latent `basis`, unit-length embeddings of `examples`, `labels` in [0, 1]."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 4096,
        dimensions: int = 64,
        neighbours: int = 15,
    ) -> "QualityModel":
        """Fit the model on at most `max_examples` documents that have a `labels.quality` value.

        Examples are deduplicated by text, and duplicate or conflicting labels are averaged.
        """
        vector = model_column(docs.sparkSession, _pack_term_vectors, "vector binary")[
            "vector"
        ]
        sample = sample_labelled_texts(docs, labels, ["quality"], max_examples)
        rows = sorted(sample.select(vector, "quality").collect())
        vectors = np.frombuffer(b"".join(row[0] for row in rows), np.float16)
        vectors = vectors.reshape(-1, _NUM_FEATURES).astype(np.float32)
        basis = fit_latent_basis(vectors, dimensions)
        return cls(
            basis,
            _l2_normalize(vectors @ basis),
            np.array([row[1] for row in rows]),
            neighbours,
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors; texts orthogonal to the latent space map to near zero."""
        return _l2_normalize(compute_term_vectors(texts) @ self.basis)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's nearest neighbours, including ties."""
        similarities = vectors @ self.examples.T
        kth = max(len(self.examples) - self.neighbours, 0)
        min_similarity = np.partition(similarities, kth, axis=1)[:, kth, None].clip(
            0.01
        )
        text_idx, example_idx = np.nonzero(similarities >= min_similarity)
        weights = similarities[text_idx, example_idx].astype(np.float64) ** _SHARPNESS
        weighted_sum = np.bincount(
            text_idx, weights * self.labels[example_idx], len(vectors)
        )
        return weighted_sum / np.bincount(text_idx, weights, len(vectors)).clip(1e-300)

    def __call__(self, texts: pa.Array) -> dict:
        if not len(self.examples):
            return {"score": np.full(len(texts), 0.5)}
        bounds = range(_TEXTS_PER_BLOCK, len(texts), _TEXTS_PER_BLOCK)
        return {
            "score": np.concatenate(
                [*map(self.vote, np.split(self.embed(texts), bounds))]
            )
        }

    def column(self, spark: SparkSession) -> Column:
        """Return a struct column with the predicted `score` for the `text` column."""
        return model_column(spark, self, "score double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column in [0, 1] by comparing each full text with every training example.

    Null texts are treated as empty. A text similar to no example scores 0, as does an empty text
    unless an example also has no words. With no examples, every text scores 0.5. All examples tied
    with the k-th neighbour are included. Rows and their order are preserved, including duplicates
    and null ids, so empty input gives empty output. An existing `score` column is replaced.
    """
    return with_struct_fields(docs, model.column(docs.sparkSession))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, leaving their columns unchanged."""
    return docs.filter(model.column(docs.sparkSession)["score"] >= min_score)
