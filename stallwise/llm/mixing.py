"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004).

For a source with sampling rate r, each document is emitted floor(r) times, plus once more with probability
r - floor(r). Independent draws would miss the target because of sampling variance. Instead, the inclusion probabilities
follow a random walk that preserves the expected word and document counts until all but a few are 0 or 1. The walk is a
martingale, so each document's inclusion probability is preserved.

The flight phase runs on blocks of bounded size, however large the source. Undecided units are regrouped into fewer
blocks for another round. A source's final block runs the landing phase, which enumerates all roundings of the few
remaining fractional probabilities.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import skew_join_groups, text_or_empty
from stallwise.operators.joins import union_by_name
from stallwise.operators.ranking import with_position
from stallwise.session import pin, materialise_to_parquet, create_local_df

LANDING_UNITS = 12
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Landing phase tolerances for the word count (as a fraction of the mean document length) and the document count.
_LANDING_TOLERANCE = np.array([0.02, 0.5])
_ROUNDING_TOLERANCE = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def _find_fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _find_null_space_direction(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Find a direction in the null space of `constraints` that moves the first unit with minimal change to the others."""
    std_devs = np.sqrt(probs * (1 - probs))
    # Add noise so the direction is non-zero even when the constraints fix the first unit.
    direction = 1e-4 * (rng.random(len(probs)) - 0.5)
    direction[0] = 1
    basis = []
    for constraint in constraints * std_devs:
        residual = constraint - sum(vector * (vector @ constraint) for vector in basis)
        if residual @ residual > _ROUNDING_TOLERANCE**2 * (constraint @ constraint):
            basis.append(residual / np.sqrt(residual @ residual))
            direction -= basis[-1] * (basis[-1] @ direction)
    return direction * std_devs


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most LANDING_UNITS remain, preserving `constraints @ probs` and expectations.

    Units are decided roughly in input order. Passing the largest first leaves small units for the landing phase, where
    they are easier to balance.
    """
    probs = probs.copy()
    while len(indices := _find_fractional_indices(probs)) > LANDING_UNITS:
        active_probs = probs[indices]
        direction = _find_null_space_direction(
            active_probs, constraints[:, indices], rng
        )
        upper_ratios = direction / (1 - active_probs)
        lower_ratios = direction / active_probs
        forward_step = 1 / max(upper_ratios.max(), -lower_ratios.min())
        backward_step = 1 / max(lower_ratios.max(), -upper_ratios.min())
        active_probs += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        probs[indices] = np.where(
            np.abs(active_probs - 0.5) > 0.5 - _ROUNDING_TOLERANCE,
            active_probs.round(),
            active_probs,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a rounding of the fractional probabilities, weighted by its likelihood and fit to the constraints."""
    indices = _find_fractional_indices(probs)
    active_probs = probs[indices]
    constraints = constraints[:, indices]
    roundings = np.arange(2 ** len(indices))[:, None] >> np.arange(len(indices)) & 1
    tolerance = _LANDING_TOLERANCE * np.maximum(
        constraints.sum(axis=1) / max(len(indices), 1), 1
    )
    imbalance = np.square((roundings - active_probs) @ constraints.T / tolerance).sum(
        axis=1
    )
    scores = (
        roundings @ np.log(active_probs / (1 - active_probs))
        - imbalance
        + rng.gumbel(size=len(roundings))
    )
    rounded_probs = probs.copy()
    rounded_probs[indices] = roundings[scores.argmax()]
    return rounded_probs


def _sample_block(block: pa.Table, seed: int) -> pa.Table:
    """Run the cube method on one block. Deterministic for a given content and seed, so reruns and task retries agree."""
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    word_counts, probs, hashes = (
        block[name].to_numpy() for name in ("size", "chance", "draw")
    )
    constraints = np.array([word_counts, np.ones(len(word_counts))])
    rng = np.random.default_rng([seed, zlib.crc32(hashes.tobytes())])
    probs = run_flight_phase(probs, constraints, rng)
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, constraints, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            weights_df.select(F.struct("name").alias("source"), "weight"),
            "source",
            "left",
        ).fillna(0)
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("position") % len(weights)).cast("int"),
    )
    return with_position(sources, [F.asc_nulls_last("source.name")]).select(
        *sources.columns, weight.alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` word count by water-filling: the excess of capped sources is redistributed by weight."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * float(max_repeats)
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = max_words <= weight * words_per_weight
        capped_count, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size) * share
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_repeats,
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        if capped_count <= prev_capped_count or not remaining_weight:
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = remaining_words / remaining_weight
        prev_capped_count = capped_count


def _split_duplicates(df: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into unique rows and duplicates. Duplicates get their unit's columns and a share of its `copies`.

    Duplicates are numbered across tasks to avoid sending a hot key to a single task. Positions within a unit are
    consecutive, so each remainder modulo its row count occurs once and the shares sum to `copies`.
    """
    duplicate_units = pin(units.filter("rows > 1"))
    if not duplicate_units.count():
        return df, df.join(duplicate_units, "identity").limit(0)
    joined = skew_join_groups(df, duplicate_units, "identity", "rows")
    duplicate_rows = pin(
        joined.filter("rows > 1").withColumn("serial", F.monotonically_increasing_id())
    )
    sort_keys = [
        F.col("identity"),
        F.xxhash64(F.struct(*df.columns).cast("string")),
        F.col("serial"),
    ]
    allocated = with_position(duplicate_rows, sort_keys).withColumn(
        "copies", F.expr("(copies + position % rows) DIV rows")
    )
    return joined.filter("rows IS NULL").select(df.columns), allocated.select(
        joined.columns
    )


def _sample_balanced_copies(units: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Resolve each unit's `chance` to 0 or 1 and add it to `copies`, using fewer `blocks` per source in each round."""
    is_fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs = []
    while not decided_dfs or not units.isEmpty():
        blocks = units.withColumn("block", F.pmod("draw", "blocks"))
        sampled = blocks.groupBy("source", "block").applyInArrow(
            lambda block: _sample_block(block, seed), blocks.schema
        )
        sampled = materialise_to_parquet(sampled, "flight")
        decided_dfs.append(sampled.filter(~is_fractional))
        units = sampled.filter(is_fractional).withColumn(
            "blocks", F.ceil(F.col("blocks") * LANDING_UNITS / block_rows)
        )
    return union_by_name(decided_dfs).withColumn(
        "copies", F.col("copies") + F.col("chance").cast("long")
    )


@dataclass(frozen=True)
class Mixture:
    """A data mixture that splits a budget of `share` times the corpus word count across sources by weight.

    `weights` is either a mapping by source name, where unlisted sources get zero, or a sequence assigned cyclically to
    sources in code point order, nulls last. Each source is capped at `max_repeats` times its size, and the excess is
    redistributed to the others by weight. A word is a run of characters other than ASCII whitespace. Null text has no
    words, and a source with no words is not sampled. Null is treated as a separate source. Rows with the same id,
    source and text split their copies as evenly as possible.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 42
    block_rows: int = 1_000
    id_col: str = "doc_id"
    source_col: str = "source"
    text_col: str = "text"

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_repeats) < 0:
            raise ValueError(
                "weights must be given, and neither they nor share or max_repeats may be negative"
            )
        if self.block_rows < 4 * LANDING_UNITS:
            raise ValueError(f"block_rows must be at least {4 * LANDING_UNITS}")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, `size`, `source_size`, source `target`, words `taken`, `copies` and `source`."""
        units = self._draw(docs)
        _, duplicate_rows = _split_duplicates(
            docs.select(self._identity().alias("identity")), units
        )
        return union_by_name([units.filter("rows = 1"), duplicate_rows]).select(
            F.col("identity.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            F.col("source.name").alias("source"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of `docs` emitted unchanged once per planned copy.

        Rows are joined to the plan in one shuffle, hash-partitioned by identity, which also spreads every source across
        all output files.
        """
        units = self._draw(docs).select("identity", "rows", "copies")
        unique_rows, duplicate_rows = _split_duplicates(
            docs.select(self._identity(), F.struct("*")).toDF("identity", "row"), units
        )
        sampled = union_by_name(
            [
                unique_rows.join(
                    units.filter("rows = 1 AND copies > 0").hint("shuffle_hash"),
                    "identity",
                ),
                duplicate_rows,
            ]
        )
        return sampled.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select("row.*")

    def _source(self) -> Column:
        """Wrap the source name in a struct to make it a null-safe join key."""
        return F.struct(F.col(self.source_col).cast("string").alias("name"))

    def _identity(self) -> Column:
        """Build a composite key of id and content hash that distinguishes documents with null or duplicate ids."""
        content_hash = F.xxhash64(self._source(), text_or_empty(self.text_col))
        return F.struct(F.col(self.id_col).alias("id"), content_hash.alias("content"))

    def _draw(self, docs: DataFrame) -> DataFrame:
        """Return one sampling unit per distinct document, with its input count in `rows` and total output in `copies`."""
        word_count = F.regexp_count(
            text_or_empty(self.text_col), F.lit(WORD_PATTERN)
        ).cast("long")
        doc_sizes = docs.select(self._identity(), self._source(), word_count).toDF(
            "identity", "source", "size"
        )
        units = materialise_to_parquet(
            doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows")),
            "sizes",
        )
        sources = units.groupBy("source").agg(
            F.expr("sum(size * rows) AS source_size"), F.count("*").alias("units")
        )
        sources = _with_targets(
            pin(_with_weights(sources, self.weights)), self.share, self.max_repeats
        )
        expected_copies = F.coalesce(
            F.try_divide("target", "source_size"), F.lit(0.0)
        ) * F.col("rows")
        sampling_cols = {
            "copies": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
            "blocks": F.ceil(F.col("units") / self.block_rows),
            "draw": F.xxhash64(F.lit(self.seed), "identity"),
        }
        units = skew_join_groups(units, sources, "source", "units").withColumns(
            sampling_cols
        )
        return _sample_balanced_copies(
            units.drop("units", "weight"), self.block_rows, self.seed
        )
