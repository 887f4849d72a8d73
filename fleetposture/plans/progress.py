"""Log and persist progress counts during the two long-running phases of a sync."""

import logging
from dataclasses import astuple, dataclass
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetposture.sinks.tables import KeyedTable

log = logging.getLogger(__name__)

PROGRESS_INTERVAL = 500

_COUNT_COLUMNS = ("done", "total", "succeeded", "failed")
_ENTRY_SCHEMA = StructType(
    [
        StructField("phase", StringType()),
        *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
    ]
)


@dataclass(frozen=True)
class Tally:
    """Counts of completed items. ``done`` may include items that neither succeeded nor failed."""

    done: int = 0
    succeeded: int = 0
    failed: int = 0

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(*map(add, astuple(self), astuple(other)))


def tally_columns(
    succeeded: Column, failed: Column, items_per_row: Column | int = 1
) -> list[Column]:
    """Return aggregate expressions that compute a ``Tally`` over completed rows, weighted by ``items_per_row``."""
    conditions = {"done": lit(True), "succeeded": succeeded, "failed": failed}
    return [
        coalesce(F.sum(when(condition, items_per_row)), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


class ProgressLog:
    """A persisted progress table with columns ``phase``, ``done``, ``total``, ``succeeded`` and ``failed``.

    A phase gets an entry at each multiple of ``every`` items and a final entry at its total. All items in a batch
    complete when it is written, so entries within a batch are linearly interpolated. New entries depend only on the
    previous entry and the cumulative counts, so a resumed phase continues without gaps or duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, every: int = PROGRESS_INTERVAL
    ) -> None:
        self._spark, self._every = spark, every
        self._entries = KeyedTable(spark, path, ["phase", "done"])
        self._reached: dict[str, Tally | None] = {}

    def read(self) -> DataFrame:
        """Return the entries written so far, or an empty DataFrame if there are none."""
        return (
            self._entries.read()
            if self._entries.exists()
            else self._spark.createDataFrame([], _ENTRY_SCHEMA)
        )

    def advance(
        self, phase: str, counts: Tally, total: int, retrying: bool = False
    ) -> None:
        """Record the cumulative ``counts`` for ``phase``.

        While a resumed phase is ``retrying`` its failures, its counts lag the stored entries, and none are added until
        it catches up. If the retries change the outcome of a completed phase, its final entry is overwritten.
        """
        log.info(
            "Phase %s: %d of %d done, %d succeeded, %d failed",
            phase,
            counts.done,
            total,
            *astuple(counts)[1:],
        )
        last_counts = self._last(phase)
        previous = last_counts or Tally()
        needs_final_entry = counts.done == total and counts != last_counts
        if not needs_final_entry and (
            counts.done < previous.done or retrying and counts.failed < previous.failed
        ):
            return
        milestones = range(
            (previous.done // self._every + 1) * self._every,
            min(counts.done + 1, total),
            self._every,
        )
        if milestones or needs_final_entry:
            final_entry = self._spark.range(
                int(needs_final_entry), numPartitions=1
            ).select(*map(lit, astuple(counts)))
            entries = self._between(previous, counts, milestones).union(final_entry)
            total_column = lit(total).cast("bigint")
            self._entries.commit(
                entries.withColumns(
                    {"phase": lit(phase), "total": total_column}
                ).select(_ENTRY_SCHEMA.names)
            )
        self._reached[phase] = counts

    def _last(self, phase: str) -> Tally | None:
        if phase not in self._reached and self._entries.exists():
            entry = (
                self.read().filter(col("phase") == phase).orderBy(desc("done")).first()
            )
            self._reached[phase] = entry and Tally(
                entry.done, entry.succeeded, entry.failed
            )
        return self._reached.get(phase)

    def _between(self, previous: Tally, current: Tally, milestones: range) -> DataFrame:
        done_delta, succeeded_delta, failed_delta = (
            end - start for start, end in zip(astuple(previous), astuple(current))
        )
        offset_expr = f"CAST(id - {previous.done} AS decimal(19, 0))"
        succeeded_expr = f"({offset_expr} * {succeeded_delta}) DIV {max(done_delta, 1)}"
        failed_expr = f"(({offset_expr} - {succeeded_expr}) * {failed_delta}) DIV {max(done_delta - succeeded_delta, 1)}"
        return self._spark.range(
            milestones.start, max(milestones.start, milestones.stop), milestones.step, 1
        ).selectExpr(
            "id AS done",
            f"{previous.succeeded} + {succeeded_expr} AS succeeded",
            f"{previous.failed} + {failed_expr} AS failed",
        )
