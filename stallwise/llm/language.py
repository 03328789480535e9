"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language sample, using a suffix automaton of the
sample that takes one step per byte. Fewer phrases mean a lower cross entropy between the text and that language.
Only letters are considered: text is lowercased, and everything between two words is collapsed to a single space.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.frames import text_or_empty
from stallwise.llm.tasks import (
    make_batch_udf,
    broadcast_model,
    to_byte_buffer,
    lengths_to_offsets,
)
from stallwise.session import create_local_df

UNDETERMINED = "und"
# Lane and warm-up lengths in bytes for vectorised parsing. Both affect performance only, never the result.
UNUSED = 256
_WARMUP_BYTES = 96
_PASSAGE_PATTERN = r"[^ ].{0,63}[^ ]{0,32}"
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}


def _has_letter(text_col: str) -> Column:
    return text_or_empty(text_col).rlike(r"\p{L}")


def _normalise_text(text_col: str) -> Column:
    """Return the lowercased words, separated and surrounded by single spaces, or an empty string if there are no letters."""
    spaced = F.regexp_replace(
        F.concat(F.lit(" "), text_or_empty(text_col), F.lit(" ")),
        r"[^\p{L}\p{M}]+",
        " ",
    )
    return F.when(_has_letter(text_col), F.lower(spaced)).otherwise("")


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton of `text`. Paths from state 0 spell exactly its substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][byte]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """A sample's suffix automaton as a dense transition table, where a byte with no transition starts a new phrase.

    Such a byte leads to a restart state: a copy of the state it would reach from the initial state. Restart states are
    numbered last, so phrases can be counted by comparing state ids. The first restart state represents bytes missing
    from the sample and cannot extend a phrase.
    """

    def __init__(self, sample: bytes):
        transitions = _build_suffix_automaton(sample)
        symbol_ids = {
            byte: symbol_id for symbol_id, byte in enumerate(transitions[0], start=1)
        }
        self._first_copy = len(transitions)
        transitions += [{}, *[transitions[state] for state in transitions[0].values()]]
        restart_states = np.arange(
            self._first_copy,
            len(transitions),
            dtype=np.min_scalar_type(len(transitions)),
        )
        table = np.repeat(restart_states[:, None], len(transitions), axis=1)
        for state, outgoing in enumerate(transitions):
            for byte, next_state in outgoing.items():
                table[symbol_ids[byte], state] = next_state
        self._table = table.ravel()
        self._rows = np.array(
            [symbol_ids.get(byte, 0) * len(transitions) for byte in range(256)]
        )
        # A phrase is encoded as its offset in the sample plus a length byte, which corrects for unequal sample sizes.
        self.phrase_bits = log2(len(sample)) + 8

    def _parse_together(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int32)
        for step_bytes in lanes:
            states = self._table.take(self._rows.take(step_bytes) + states)
            phrase_counts += states >= self._first_copy
        return states, phrase_counts

    def _parse_alone(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self._table), 0
        for row_offset in self._rows.take(lane).tolist():
            state = table[row_offset + state]
            phrase_count += state >= self._first_copy
        return state, phrase_count

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases that start in each lane of a byte matrix, whose columns are consecutive chunks of the input.

        Greedy parses from different offsets converge quickly, so each lane's start state is predicted from a warm-up
        over the end of the previous lane. Mispredicted lanes are parsed again, which makes the counts exact.
        """
        predicted_states, _ = self._parse_together(
            lanes[-_WARMUP_BYTES:, :-1], np.full(lanes.shape[1] - 1, self._first_copy)
        )
        start_states = np.insert(predicted_states, 0, self._first_copy)
        end_states, phrase_counts = self._parse_together(lanes, start_states)
        for lane in np.flatnonzero(start_states[1:] != end_states[:-1]) + 1:
            while (
                lane < len(start_states) and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = self._parse_alone(
                    lanes[:, lane], int(start_states[lane])
                )
                lane += 1
        return phrase_counts


class LanguageModel:
    """A language classifier with one cross-parser per language, each built from a sample of lowercased words."""

    def __init__(self, samples: Mapping[str, bytes]):
        self.languages = sorted(samples)
        self._parsers = [CrossParser(samples[language]) for language in self.languages]

    def count_phrases(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts with one row per language and one column per text."""
        text_bytes, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets)
        lane_counts = lengths // UNUSED + 1
        padding = lane_counts * UNUSED - lengths
        padded = np.zeros(lane_counts.sum() * UNUSED, np.uint8)
        padded[
            np.tile([True, False], len(texts)).repeat(
                np.column_stack([lengths, padding]).ravel()
            )
        ] = text_bytes
        lanes = padded.reshape(-1, UNUSED).T.copy()
        lane_offsets = lengths_to_offsets(lane_counts)[:-1]
        # Samples contain no zero bytes, so each padding byte counts as one phrase and no phrase spans two texts.
        return (
            np.array(
                [
                    np.add.reduceat(parser.count_phrases(lanes), lane_offsets)
                    for parser in self._parsers
                ]
            )
            - padding
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, with its score and cross entropy."""
        lengths = np.diff(to_byte_buffer(texts)[1])
        phrase_bits = np.array([[parser.phrase_bits] for parser in self._parsers])
        bits = self.count_phrases(texts) * phrase_bits
        min_bits = bits.min(axis=0)
        score = 1 / np.exp((min_bits - bits) / phrase_bits.mean()).sum(axis=0)
        language = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(lengths, bits.argmin(axis=0) + 1, 0)
        )
        entropy = pa.array(min_bits / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.StructArray.from_arrays(
            [language, pa.array(np.where(lengths, score, 0)), entropy],
            list(_PREDICTION_FIELDS),
        )


def _limit_per_language(
    df: DataFrame, limit: int, *order_by: str | Column
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("language").orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def _sample_texts(texts: DataFrame, sample_rows: int, max_languages: int) -> DataFrame:
    """Sample the distinct texts with the lowest `key` per language, pre-filtering by a threshold to reduce the shuffle."""
    language_stats = (
        texts.groupBy("language")
        .agg(F.approx_count_distinct("key"), F.min("key"))
        .take(max_languages + 1)
    )
    if len(language_stats) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} languages")
    thresholds = [
        (
            language,
            max(
                min_key,
                min(2**64 * sample_rows // max(distinct_count, 1), 2**64 - 1) - 2**63,
            ),
        )
        for language, distinct_count, min_key in language_stats
    ]
    thresholds = F.broadcast(
        create_local_df(texts.sparkSession, thresholds, "language string, bar long")
    )
    candidates = texts.join(thresholds, "language").filter("key <= bar").distinct()
    return _limit_per_language(candidates, sample_rows, "key")


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 500,
    sample_bytes: int = 32_000,
    max_languages: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on `sample_bytes` of passages per language, sampled evenly from up to `sample_rows` distinct texts.

    Texts and passages are selected by hash, so the result is independent of ids, duplicates and row order. Rows with no
    letters or a null or `und` label are ignored. Each language takes about 4 MB with the defaults and 33 MB at most.
    To bound the broadcast size, more than `max_languages` languages raise a ValueError.
    """
    docs_with_letters = labelled_docs.filter(_has_letter(text_col)).select(
        F.col(lang_col).cast("string"), text_or_empty(text_col)
    )
    texts = docs_with_letters.toDF("language", "text").filter(
        F.col("language") != UNDETERMINED
    )
    sampled = _sample_texts(
        texts.withColumn("key", F.xxhash64("text")), sample_rows, max_languages
    )
    passage_array = F.regexp_extract_all(
        _normalise_text("text"), F.lit(_PASSAGE_PATTERN), 0
    )
    sorted_by_hash = F.sort_array(
        F.transform(
            passage_array,
            lambda passage: F.struct(F.xxhash64(passage), passage.alias("passage")),
        )
    )
    passages = sampled.select(
        "language", F.posexplode(sorted_by_hash["passage"]).alias("turn", "passage")
    )
    distinct_passages = passages.groupBy("language", "passage").agg(
        F.min("turn").alias("turn")
    )
    # Passages are at least 64 bytes long, except at the end of a text.
    selected_passages = _limit_per_language(
        distinct_passages,
        sample_bytes // 64 + sample_rows,
        "turn",
        F.xxhash64("passage"),
    )
    samples = defaultdict(list)
    for language, _, passage in sorted(
        selected_passages.select("language", "place", "passage").collect()
    ):
        samples[language].append(passage)
    return LanguageModel(
        {
            name: f" {' '.join(parts)} ".encode()[:sample_bytes]
            for name, parts in samples.items()
        }
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
    )
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0), F.lit(None)).cast(
            f"struct<{schema}>"
        )
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return make_batch_udf(lambda texts: model_broadcast.value.predict(texts), schema)(
        _normalise_text(text_col)
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `bits_per_byte`, computed from the full text without a shuffle.

    The score is the top language's softmax probability, where each extra phrase makes a language e times less likely.
    Ties are broken by language name. `bits_per_byte` is high for text that resembles no known language. Null text, text
    with no letters and a model with no languages all yield `und`, 0 and null.
    """
    prediction = _predict_language(docs, model, text_col)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: all model languages) with at least `min_score`.

    Rows are returned unchanged. If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter(text_col))
    prediction = _predict_language(docs, model, text_col)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
