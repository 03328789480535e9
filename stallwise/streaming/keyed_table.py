"""A bucketed Parquet table with exactly-once batch upserts.

Each batch writes only its changed rows as a new run (a set of bucket files, as in an LSM tree), and commits with one
numbered marker file that lists the active runs. Commits are atomic: an interruption leaves the table as it was either
before or after the batch. All runs use the same bucketing, so Spark finds the latest row per key without shuffling the
table, and a small batch reads only the buckets that contain its keys.
"""

import json
import re
import uuid
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.functions.text import null_safe_key
from stallwise.operators.dedup import first_per_key
from stallwise.operators.joins import lookup_join
from stallwise.session import pin, get_shuffle_partitions, create_local_df
from stallwise.sources.buckets import read_bucketed, write_bucketed
from stallwise.sources.files import HadoopFileSystem

BatchId = int | str

DELETED = "_deleted"
_MAX_LISTED_KEYS = 10_000
_MAX_BROADCAST_VALUES = 500_000


class KeyedTable:
    """A single-writer table in `folder` with one row per value of the string column `key`, including null.

    The first batch fixes the number of `buckets`, by default to the session's number of shuffle partitions.
    """

    # Number of same-generation runs compacted into one run of the next generation. Keeps write amplification low.
    compact_after = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        schema: StructType | str,
        buckets: int | None = None,
    ):
        self.key = key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = self._files.qualified(folder)
        metadata_schema = StructType.fromDDL(
            f"_key string, {DELETED} boolean, _commit long"
        )
        self._stored_schema = StructType([*self.schema, *metadata_schema])
        self._commits = self._count_commits()
        self._state = {
            "buckets": buckets or get_shuffle_partitions(spark),
            "batch": None,
            "runs": [],
        }
        if self._commits:
            self._state = json.loads(self._files.read(self._marker(self._commits - 1)))
        self._merged_away: list[str] = []

    @property
    def last_batch(self) -> str | None:
        return self._state["batch"]

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return str(batch_id) == self.last_batch or self._files.exists(
            self._receipt(batch_id)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(self._scan(self._state["runs"]))

    def lookup(
        self,
        probe_df: DataFrame,
        unique: bool = False,
        apart_from: BatchId | None = None,
    ) -> DataFrame:
        """Return the current rows for the keys in `probe_df`, excluding any written by the batch `apart_from`.

        Only the lookup keys are shuffled. Set `unique` to skip deduplication if they are already distinct. `probe_df`
        is then read twice and should be wrapped in `computed_once`.
        """
        row_versions = self._scan(self._state["runs"])
        buckets = self._state["buckets"]
        if not self._commits:
            return self._current(row_versions)
        keys = probe_df.select(self._key_of(probe_df).alias("_key"))
        if not unique:
            keys = pin(keys.distinct())
        # Bucket pruning only works with literal keys. With many more keys than buckets, there is nothing to prune.
        max_keys = min(4 * buckets, _MAX_LISTED_KEYS)
        if len(collected_keys := keys.take(max_keys + 1)) <= max_keys:
            row_versions = row_versions.filter(
                F.col("_key").isin([key for (key,) in collected_keys])
            )
        else:
            row_versions = row_versions.join(
                keys.repartition(buckets, "_key").hint("shuffle_hash"), "_key", "semi"
            )
        return self._current(row_versions, apart_from)

    def related_to(
        self, probe_df: DataFrame, column: str, apart_from: BatchId | None = None
    ) -> DataFrame:
        """Return the current rows whose string `column` matches, or once matched, a value in `probe_df` (null-safe).

        Unless `probe_df` is empty, this scans that column and the key in all buckets. A caller that already has a
        batch's `changes` can pass its id as `apart_from` to exclude those rows from the search and the result.
        """
        runs = [
            run
            for run in self._state["runs"]
            if apart_from is None or run != self._run_of(apart_from)
        ]
        if not runs:
            return self._current(self._scan([]))
        join_key = null_safe_key(F.col(column)).alias("_value")
        values = pin(probe_df.select(join_key).distinct())
        if not (value_count := values.count()):
            return self._current(self._scan([]))
        existing_df = self._scan(runs).select(self.key, join_key)
        if value_count <= _MAX_BROADCAST_VALUES:
            return self.lookup(
                existing_df.join(F.broadcast(values), "_value", "semi"),
                apart_from=apart_from,
            )
        return self.lookup(
            lookup_join(existing_df, values, "_value"), apart_from=apart_from
        )

    def changes(self, batch_id: BatchId) -> DataFrame:
        """Return the rows inserted or updated by a recent batch."""
        run_df = self._spark.read.schema(self._stored_schema).parquet(
            self._path(self._run_of(batch_id))
        )
        return run_df.filter(~F.col(DELETED)).select(self.schema.names)

    def upsert(self, batch_id: BatchId, rows: DataFrame) -> None:
        """Upsert `rows`, one per key, unless the batch is already committed. A true `_deleted` deletes the key."""
        if self.has(batch_id):
            return
        metadata_columns = {
            "_key": self._key_of(rows),
            DELETED: F.col(DELETED) if DELETED in rows.columns else F.lit(False),
            "_commit": F.lit(self._commits),
        }
        previous_runs = self._state["runs"]
        runs = [
            *self._compacted(previous_runs),
            self._write(rows.withColumns(metadata_columns), generation=0),
        ]
        if self.last_batch is not None and not self._files.exists(
            self._receipt(self.last_batch)
        ):
            self._files.write(self._receipt(self.last_batch), previous_runs[-1])
        state = self._state | {"batch": str(batch_id), "runs": runs}
        try:
            self._files.write(self._marker(self._commits), json.dumps(state))
        except FileExistsError as error:
            raise RuntimeError(
                f"{self._folder} was changed by another writer; open it again and retry"
            ) from error
        self._state, self._commits = state, self._commits + 1
        if superseded_runs := [run for run in previous_runs if run not in runs]:
            # Delete the runs superseded by the previous compaction. The delay gives active readers time to finish.
            for run in self._merged_away:
                self._files.discard(self._path(run))
            self._merged_away = superseded_runs

    def superseded(self) -> list[str]:
        """Return the paths of superseded runs and failed writes, for a retention job. Excludes in-progress batches."""
        inactive_runs = [
            run
            for run in self._files.names(self._path(""))
            if run not in self._state["runs"]
        ]
        commit_matches = {
            run: re.fullmatch(r"\d+-(\d+)-[0-9a-f]{32}", run) for run in inactive_runs
        }
        return [
            self._path(run)
            for run, match in commit_matches.items()
            if match and int(match[1]) < self._commits
        ]

    def _key_of(self, rows: DataFrame) -> Column:
        """Return the null-safe key, reusing `_key` if present so that Spark recognizes existing partitioning by it."""
        return (
            F.col("_key") if "_key" in rows.columns else null_safe_key(F.col(self.key))
        )

    def _run_of(self, batch_id: BatchId) -> str:
        is_last = str(batch_id) == self.last_batch
        return (
            self._state["runs"][-1]
            if is_last
            else self._files.read(self._receipt(batch_id))
        )

    def _marker(self, commit_number: int) -> str:
        return f"{self._folder}/commits/{commit_number:010d}"

    def _receipt(self, batch_id: BatchId) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(batch_id)):
            raise ValueError(
                f"a batch id may hold only letters, digits, '_', '.' and '-', unlike {batch_id!r}"
            )
        return f"{self._folder}/batches/batch-{batch_id}"

    def _path(self, run: str) -> str:
        return f"{self._folder}/data/{run}"

    def _count_commits(self) -> int:
        """Count commits by exponential search. Markers are numbered without gaps, so no directory listing is needed."""
        upper_bound = 1
        while self._files.exists(self._marker(upper_bound - 1)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self._files.exists(self._marker(n)),
        )

    def _scan(self, runs: list[str]) -> DataFrame:
        if not runs:
            return create_local_df(self._spark, [], self._stored_schema)
        path_glob = self._path("{" + ",".join(runs) + "}")
        return read_bucketed(
            self._spark, path_glob, self._stored_schema, "_key", self._state["buckets"]
        )

    def _current(
        self, row_versions: DataFrame, apart_from: BatchId | None = None
    ) -> DataFrame:
        latest_df = first_per_key(row_versions, "_key", "-_commit").filter(
            ~F.col(DELETED)
        )
        if apart_from is not None:
            _, commit_number, _ = self._run_of(apart_from).split("-")
            latest_df = latest_df.filter(F.col("_commit") != int(commit_number))
        return latest_df.select(self.schema.names)

    def _write(self, rows: DataFrame, generation: int) -> str:
        run = f"{generation}-{self._commits}-{uuid.uuid4().hex}"
        write_bucketed(
            rows.to(self._stored_schema),
            self._files.claim(self._path(run)),
            "_key",
            self._state["buckets"],
        )
        return run

    def _compacted(self, runs: list[str]) -> list[str]:
        """Compact generation 0 if full, along with each older generation this would fill. Return the resulting runs."""
        to_compact, generation = [], 0
        while (
            len(
                generation_runs := [
                    run for run in runs if run.startswith(f"{generation}-")
                ]
            )
            + bool(to_compact)
            >= self.compact_after
        ):
            to_compact, generation = generation_runs + to_compact, generation + 1
        if not to_compact:
            return runs
        older_runs = runs[: -len(to_compact)]
        latest_df = first_per_key(self._scan(to_compact), "_key", "-_commit")
        return [
            *older_runs,
            self._write(
                latest_df if older_runs else latest_df.filter(~F.col(DELETED)),
                generation,
            ),
        ]


def list_superseded_runs(spark: SparkSession, job_folder: str) -> list[str]:
    """List the `superseded` paths of all keyed tables in a job. Their schemas are not needed, so a dummy is used."""
    tables = [
        KeyedTable(spark, f"{job_folder}/{name}", "key", "key string")
        for name in HadoopFileSystem(spark).names(job_folder)
    ]
    return [path for table in tables for path in table.superseded()]
