"""Toxicity scoring with a classifier chain (Read et al., 2009).

The chain has one sparse logistic model per category. Each model's features are term presence and
the probabilities from all earlier models. Training uses out-of-fold probabilities, so later models
learn how reliable they are on unseen text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    arrays_overlap,
    avg,
    count,
    desc,
    explode,
    from_json,
    lit,
    lower,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from coursemart.functions.columns import or_zero
from coursemart.llm.batches import (
    Terms,
    to_list_array,
    flatten_lists,
    offsets_to_segment_ids,
)
from coursemart.llm.documents import sample_labelled_texts, extract_words
from coursemart.llm.workers import model_column, with_struct_fields
from coursemart.sources.scratch import staged

# Seed words that assign categories to a text already labelled as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "profanity": ("ass", "bastard", "bitch", "crap", "damn", "fuck", "shit"),
    "threat": ("die", "hurt", "kill", "murder", "shoot", "stab"),
}

# Stems let the model generalize across inflections of a word.
_STEM_BYTES = (4, 5, 6, 7)
_MAX_SWEEPS = 2000
_TOLERANCE = 0.05

# A sparse feature column: the row indices and values of its non-zero entries.
Feature = tuple[np.ndarray, np.ndarray]


def _extract_terms(texts: pa.Array) -> Terms:
    """Extract words and stems. A repeat is a separate term, since one occurrence may be noise."""
    terms = Terms.words_and_stems(texts, _STEM_BYTES).ordered()
    return Terms(np.where(terms.doubled(), ~terms.hashes, terms.hashes), terms.offsets)


def _extract_term_sets(texts: pa.Array) -> dict:
    terms = _extract_terms(texts).distinct()
    return {"terms": to_list_array(terms.hashes.view(np.int64), terms.offsets)}


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: Sequence[Feature], labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an elastic-net logistic regression by coordinate descent.

    Examples labelled NaN are ignored. Returns the weights and the probability of every example.
    Feature 0 is the unpenalized intercept; a pseudocount of 0.5 per class keeps it finite.
    """
    is_labelled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    feature_idx = np.repeat(
        np.arange(len(features)), [len(rows) for rows, _ in features]
    )
    all_rows, all_values = map(np.concatenate, zip(*features))
    l1 = np.where(np.arange(len(features)) > 0, penalty, 0.0)
    l2 = l1 / 50
    weights = np.zeros(len(features))
    weights[0] = np.log(
        (targets.sum() + 0.5) / (is_labelled.sum() - targets.sum() + 0.5)
    )
    margins = np.full(len(labels), weights[0])

    def update_coordinate(index: int) -> None:
        (rows, values), weight = features[index], weights[index]
        probs = _sigmoid(margins[rows])
        masked_values = values * is_labelled[rows]
        prior_grad = l2[index] * weight if index else _sigmoid(weight) - 0.5
        grad = masked_values @ (probs - targets[rows]) + prior_grad
        hessian = masked_values**2 @ (probs * (1 - probs)) + (
            l2[index] if index else 0.25
        )
        newton_weight = weight - grad / hessian
        step = (
            np.sign(newton_weight) * max(abs(newton_weight) - l1[index] / hessian, 0)
            - weight
        )
        step = min(max(step, -1), 1)
        weights[index] += step
        margins[rows] += step * values

    for _ in range(_MAX_SWEEPS):
        errors = (_sigmoid(margins) - targets) * is_labelled
        grads = (
            np.bincount(feature_idx, errors[all_rows] * all_values, len(features))
            + l2 * weights
        )
        grads[0] += _sigmoid(weights[0]) - 0.5
        violations = np.where(
            weights != 0, abs(grads + l1 * np.sign(weights)), abs(grads) - l1
        )
        if violations.max() <= _TOLERANCE:
            return weights, _sigmoid(margins)
        active = np.argsort(-violations, kind="stable")[
            : np.count_nonzero(violations > _TOLERANCE)
        ]
        for index in active[:64].tolist():
            update_coordinate(index)
    raise ArithmeticError(f"the weights did not settle in {_MAX_SWEEPS} sweeps")


def _dense_feature(values: np.ndarray) -> Feature:
    return np.arange(len(values)), values


def fit_classifier_chain(
    terms: Sequence[Feature], labels: np.ndarray, folds: int, penalty: float
) -> list[np.ndarray]:
    """Fit a model per label column and return its intercept, term and earlier-model weights."""
    features = [_dense_feature(np.ones(len(labels))), *terms]
    models = []
    fold_ids = np.arange(len(labels)) % folds
    for targets in labels.T:
        models.append(fit_logistic(features, targets, penalty)[0])
        if len(models) == labels.shape[1]:
            break
        out_of_fold_probs = np.empty(len(targets))
        for held_out in (fold_ids == fold for fold in range(folds)):
            _, probs = fit_logistic(
                features, np.where(held_out, np.nan, targets), penalty
            )
            out_of_fold_probs[held_out] = probs[held_out]
        features.append(_dense_feature(out_of_fold_probs))
    return models


def _select_predictive_terms(
    examples: DataFrame, categories: Sequence[str], limit: int
) -> list[int]:
    """Select the most significant terms among those that at least double a category's odds."""

    def compute_z_score(category: str, rate: float) -> Column:
        positives = F.sum(category)
        total = count(category)
        z_score = try_divide(positives - total * rate, sqrt(total * rate * (1 - rate)))
        return when(positives * (1 - rate) >= 2 * (total - positives) * rate, z_score)

    base_rates = examples.agg(*(or_zero(avg(name)) for name in categories)).first()
    z_scores = map(compute_z_score, categories, base_rates)
    ranked_terms = (
        examples.select(explode("terms").alias("term"), *categories)
        .groupBy("term")
        .agg(array_max(array(*z_scores)).alias("surprise"), count("*").alias("texts"))
        .filter("surprise > 0 AND texts > 1")
        .orderBy(desc("surprise"), "term")
    )
    return sorted(row.term for row in ranked_terms.take(limit))


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: sorted term hashes in `terms`, and each category's weights in `links`."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        *,
        seeds: Mapping[str, Sequence[str]] | None = None,
        max_examples: int = 12_000,
        max_terms: int = 2000,
        folds: int = 3,
        penalty: float = 0.3,
    ) -> "ClassifierChain":
        """Fit the chain on the 0/1 columns `categories` of `labels`, in that order.

        When the last column is the only toxicity label, `seeds` prepends finer categories to the
        chain: a toxic text belongs to a category if it contains one of its seed words. At most
        `max_examples` documents are used, reduced in Spark to `max_terms` terms. Null labels are
        ignored, texts are deduplicated, and conflicting labels are averaged.
        """
        words = extract_words(lower("text"))
        toxic_label = F.col(categories[-1])
        seed_labels = {
            name: toxic_label * arrays_overlap(words, lit(list(seed_words))).cast("int")
            for name, seed_words in (seeds or {}).items()
        }
        sample = sample_labelled_texts(
            docs, labels, categories, max_examples
        ).withColumns(seed_labels)
        chain = (*seed_labels, *categories)
        term_sets = model_column(
            docs.sparkSession, _extract_term_sets, "terms array<long>"
        )
        with staged(
            with_struct_fields(sample, term_sets).select("terms", *chain)
        ) as examples:
            terms = np.array(
                _select_predictive_terms(examples, chain, max_terms), np.int64
            )
            vocab = from_json(lit(str(terms.tolist())), "array<long>")
            table = examples.select(
                xxhash64("*").alias("order"), array_intersect("terms", vocab), *chain
            ).toArrow()
        _, doc_terms, *label_cols = (
            col.combine_chunks() for col in table.sort_by("order").columns
        )
        values, offsets = flatten_lists(doc_terms)
        has_term = np.zeros((len(terms), len(table)), bool)
        has_term[
            terms.searchsorted(values.to_numpy()), offsets_to_segment_ids(offsets)
        ] = True
        features = [
            (rows, np.ones(len(rows))) for rows in map(np.flatnonzero, has_term)
        ]
        targets = np.column_stack([col.fill_null(np.nan) for col in label_cols])
        models = fit_classifier_chain(features, targets, folds, penalty)
        unused = np.flatnonzero(
            ~np.any([coef[1 : len(terms) + 1] for coef in models], axis=0)
        )
        return cls(
            chain,
            np.delete(terms, unused),
            [np.delete(coef, unused + 1) for coef in models],
        )

    def __call__(self, texts: pa.Array) -> dict:
        terms = _extract_terms(texts)
        hashes = terms.hashes.view(np.int64)
        # Prefilter on the low 16 bits to drop most out-of-vocabulary terms before the exact match.
        candidates = np.flatnonzero(
            np.isin(hashes & 0xFFFF, self.terms & 0xFFFF, kind="table")
        )
        matches = candidates[np.isin(hashes[candidates], self.terms)]
        features = np.zeros((len(texts), 1 + len(self.terms) + len(self.links)))
        features[:, 0] = 1
        text_idx = terms.offsets.searchsorted(matches, "right") - 1
        features[text_idx, 1 + self.terms.searchsorted(hashes[matches])] = 1
        for coef in self.links:
            features[:, len(coef)] = _sigmoid(
                (features[:, : len(coef)] * coef).sum(axis=1)
            )
        probs = features[:, -len(self.links) :].T * (terms.counts > 0)
        return {
            f"p_{name}": prob for name, prob in zip(self.categories, probs, strict=True)
        }


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each full text and add a `p_<category>` probability column per category.

    A text that is null or has no words scores 0. A term counts at most twice and is not normalized
    by text length. A category with no labels scores 0.5. All rows and their order are preserved,
    including duplicates and null ids, so an empty input stays empty. Existing columns with the same
    names are replaced.
    """
    fields = ", ".join(f"`p_{name}` double" for name in chain.categories)
    return with_struct_fields(docs, model_column(docs.sparkSession, chain, fields))
