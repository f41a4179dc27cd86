"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a reference sample of a language's
labelled text. Encoding a phrase takes log2(reference length) bits, so the phrase count times that
factor estimates the cross entropy. The language that needs the fewest bits is the prediction.
Matching uses suffix automata.
"""

from array import array
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    create_map,
    exists,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from coursemart.llm.batches import (
    Bytes,
    build_translation_table,
    lengths_to_offsets,
    sum_segments,
)
from coursemart.llm.workers import model_column, with_struct_fields
from coursemart.operators.running import top_n_per_key

UNDETERMINED = "und"

# Texts are split into blocks of this size for vectorized parsing.
BLOCK_BYTES = 256

# Two greedy parses of the same input almost always synchronize within this many bytes.
_WARMUP_BYTES = 64

_LETTER = r"\p{L}"
_PASSAGE = r"(?s)\p{L}.{0,127}"
_LETTER_TABLE = build_translation_table(lambda char: char if char.isalpha() else " ")
_PADDING, _UNSEEN = 0, 1


def normalize(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and replace each run of non-letter ASCII characters with one space."""
    letters = Bytes.of(pc.utf8_lower(texts)).translate(_LETTER_TABLE).squeeze(b" ")
    return letters.to_arrow(pa.large_binary()).to_pylist()


def build_suffix_automaton(symbols: bytes, alphabet_size: int) -> np.ndarray:
    """Build a suffix automaton as a [state, symbol] transition table; 0 means no transition."""
    transitions = [array("i", bytes(4 * alphabet_size))]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append(array("i", bytes(4 * alphabet_size)))
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and not transitions[state][symbol]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target][:])
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol], state = clone, suffix_links[state]
    return np.frombuffer(b"".join(transitions), np.int32).reshape(-1, alphabet_size)


class TextBlocks:
    """Texts split into blocks, one per column of `steps`. Each text's last block is zero-padded."""

    def __init__(self, texts: list[bytes]) -> None:
        block_counts = [-(-len(text) // BLOCK_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(n * BLOCK_BYTES, b"\0") for text, n in zip(texts, block_counts)
        )
        self.steps = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        self.offsets = lengths_to_offsets(block_counts)
        self.continues = np.ones(self.offsets[-1] + 1, bool)
        self.continues[self.offsets] = False


class CrossParser:
    """Counts the phrases in a greedy parse against a reference text, with one lookup per byte.

    The transition table has one phrase-start state per symbol, followed by the suffix automaton.
    When a match cannot be extended, the symbol transitions to its phrase-start state, so each
    visit to such a state marks a new phrase.
    """

    def __init__(self, reference: bytes) -> None:
        distinct_bytes = sorted(set(reference))
        alphabet_size = len(distinct_bytes) + 2
        self._at_rest = alphabet_size**2
        self._symbols = np.full(256, _UNSEEN, np.uint8)
        self._symbols[[0, *distinct_bytes]] = [_PADDING, *range(2, alphabet_size)]
        transitions = build_suffix_automaton(
            reference.translate(self._symbols.tobytes()), alphabet_size
        )
        table = np.concatenate([transitions[transitions[0]], transitions])
        # From the unseen-symbol state or the root state, every symbol starts a new phrase.
        table[[_UNSEEN, alphabet_size]] = 0
        table += np.where(
            table > 0, np.int32(alphabet_size), np.arange(alphabet_size, dtype=np.int32)
        )
        table[:, _PADDING] = alphabet_size
        table *= alphabet_size
        self._table = table.ravel()

    def phrases(self, blocks: TextBlocks) -> np.ndarray:
        """Return the exact phrase count for each text.

        Each block is parsed speculatively from a start state predicted from the end of the
        previous block. The few mispredicted blocks are then reparsed sequentially.
        """
        root_states = np.full(blocks.steps.shape[1], self._at_rest, np.int32)
        warmup_states, _ = self._parse_all(root_states, blocks.steps[-_WARMUP_BYTES:])
        start_states = np.where(
            blocks.continues[:-1], np.roll(warmup_states, 1), root_states
        )
        end_states, phrase_counts = self._parse_all(start_states, blocks.steps)
        for block in np.flatnonzero(
            blocks.continues[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                blocks.continues[block] and start_states[block] != end_states[block - 1]
            ):
                start_states[block] = end_states[block - 1]
                end_states[block], phrase_counts[block] = self._parse(
                    start_states[block], blocks.steps[:, block]
                )
                block += 1
        return sum_segments(phrase_counts, blocks.offsets)

    def _parse_all(
        self, states: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int16)
        for step in steps:
            states = self._table.take(states + self._symbols.take(step))
            phrase_counts += states < self._at_rest
        return states, phrase_counts

    def _parse(self, state: int, block: np.ndarray) -> tuple[int, int]:
        table = self._table.data
        root_state = self._at_rest
        phrase_count = 0
        for symbol in self._symbols.take(block).tolist():
            state = table[state + symbol]
            phrase_count += state < root_state
        return state, phrase_count


class LanguageModel:
    """Holds one reference text per language. The automata are built once per worker."""

    def __init__(self, references: Mapping[str, str]) -> None:
        self.languages = sorted(references)
        texts = pa.array(
            [references[language] for language in self.languages], pa.string()
        )
        self._specimens = normalize(texts)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        sample_docs: int = 1000,
        passages: int = 512,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

        For each language, sample about `sample_docs` rows by hash, then select at most `passages`
        distinct passages of up to 128 characters from their full texts. An automaton uses about
        25 KB of worker memory per passage. Raises `ValueError` if there are more than
        `max_languages` languages.
        """
        valid_docs = labelled.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        counts = valid_docs.groupBy("lang").count().take(max_languages + 1)
        if len(counts) > max_languages:
            raise ValueError(f"`lang` has more than {max_languages} values")
        if not counts:
            return cls({})
        sample_modulus = create_map(
            *(
                lit(item)
                for lang, count in counts
                for item in (lang, -(-count // sample_docs))
            )
        )
        candidates = (
            valid_docs.filter(
                pmod(xxhash64("doc_id", "text"), sample_modulus[col("lang")]) == 0
            )
            .select("lang", explode(regexp_extract_all("text", lit(_PASSAGE), 0)))
            .toDF("lang", "passage")
            .distinct()
        )
        selected = top_n_per_key(
            candidates, ["lang"], [xxhash64("passage"), col("passage")], passages
        )
        reference = array_join(sort_array(collect_list("passage")), " ")
        return cls(dict(selected.groupBy("lang").agg(reference).collect()))

    def __call__(self, texts: pa.Array) -> dict:
        if not self.languages:
            zeros = np.zeros(len(texts))
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": zeros,
                "fit": zeros,
            }
        normalized = normalize(texts)
        blocks = TextBlocks(normalized)
        sizes = np.array([*map(len, normalized)])
        phrase_counts = np.transpose(
            [parser.phrases(blocks) for parser in self._parsers]
        )
        # A phrase is a reference offset or a literal byte, so tiny references are not favoured.
        bits = phrase_counts * np.log2([len(text) + 256 for text in self._specimens])
        phrase_breaks = phrase_counts[np.arange(len(texts)), bits.argmin(axis=1)] - 1
        probability = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        best_language = pa.array(self.languages).take(bits.argmin(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, best_language, UNDETERMINED),
            "score": pc.if_else(has_letter, probability, 0.0),
            "fit": pc.if_else(has_letter, 1 - phrase_breaks / sizes.clip(1), 0.0),
        }

    def column(self, spark: SparkSession) -> Column:
        """Return the prediction for `text` as a struct column of `lang_pred`, `score` and `fit`."""
        return model_column(spark, self, "lang_pred string, score double, fit double")

    @cached_property
    def _parsers(self) -> list[CrossParser]:
        return [CrossParser(reference) for reference in self._specimens]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language predicted from the full text (`lang_pred`), with its `score` and `fit`.

    `score` is a probability relative to the model's languages only. `fit` measures absolute match
    quality: the fraction of bytes with no phrase break, which is near 0 for an unknown script.

    Null texts and texts without letters get 'und' with a score and fit of 0, as do all texts if
    the model has no languages. Ties go to the language whose name sorts first. All rows are
    preserved, including duplicates and null ids, and empty input returns no rows. Existing columns
    with these names are overwritten.
    """
    return with_struct_fields(docs, model.column(docs.sparkSession))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, min_fit: float = 0.25
) -> DataFrame:
    """Return the rows whose prediction exceeds both `min_score` and `min_fit`, unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    # Wrap the prediction in an array so it is evaluated only once for both comparisons.
    predictions = F.array(model.column(docs.sparkSession))
    return docs.filter(
        exists(predictions, lambda p: (p.score > min_score) & (p.fit > min_fit))
    )
