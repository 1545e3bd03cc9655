"""One ingest run over landed trip tables, with each expensive step done once and on demand.

The stages are lazily composable in ``operators.ingest``; run as-is, a job
that needs several outputs would re-derive the whole chain from the raw
scans for each of them.  This run writes three small or reused results as
tables, when a stage that needs them is first asked for:

1. the listing of usable files, with month flags and parse batches;
2. the surviving copies of flagged months, the only rows that are shuffled;
3. the parse decisions, one row per file or flagged month;

and optionally the clean trips, so that counts, coordinates and reports read
them instead of the raw scans.  The tables lie in the session's checkpoint
folder, so they survive the loss of an executor.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ingest as ing
from ..operators.joins import BROADCAST_MAX_ROWS
from ..session import materialize
from ..sources import manifest as man
from ..sources.tables import spread_small_input


class TripStages:
    """The stages of one ingest run; each is computed when it is first used."""

    def __init__(self, files: DataFrame, trip_records: DataFrame, legacy_trip_records: DataFrame,
                 checkpoint_clean: bool = False, threshold: float = ing.FALLBACK_THRESHOLD):
        self.files, self.trip_records, self.legacy_trip_records = files, trip_records, legacy_trip_records
        self.checkpoint_clean, self.threshold = checkpoint_clean, threshold

    @cached_property
    def usable(self) -> DataFrame:
        return materialize(man.usable_files(self.files), "usable_files")

    @cached_property
    def n_usable(self) -> int:
        return self.usable.count()

    @cached_property
    def small_listing(self) -> bool:
        """Every per-file or per-month table may be broadcast: none has more rows than there are usable files."""
        return self.n_usable <= BROADCAST_MAX_ROWS

    @cached_property
    def harmonized(self) -> DataFrame:
        return ing.harmonized_trips(self.files, spread_small_input(self.trip_records),
                                    spread_small_input(self.legacy_trip_records), self.usable, self.small_listing)

    @cached_property
    def firsts(self) -> DataFrame:
        return materialize(ing.flagged_firsts(self.harmonized), "flagged_firsts")

    @cached_property
    def deduplicated(self) -> DataFrame:
        return ing.deduplicated_trips(self.harmonized, self.firsts)

    @cached_property
    def parsed(self) -> DataFrame:
        decisions = materialize(ing.batch_decisions(self.deduplicated, self.threshold), "parse_decisions")
        return ing.parse_trip_times(self.deduplicated, self.threshold, self.small_listing, decisions)

    @cached_property
    def clean(self) -> DataFrame:
        clean = ing.clean_trips(self.parsed)
        return materialize(clean, "clean_trips") if self.checkpoint_clean else clean


def run_ingest(files: DataFrame, trip_records: DataFrame, legacy_trip_records: DataFrame,
               checkpoint_clean: bool = False, threshold: float = ing.FALLBACK_THRESHOLD) -> TripStages:
    return TripStages(files, trip_records, legacy_trip_records, checkpoint_clean, threshold)


def require_usable(files: DataFrame, n_usable: int | None = None) -> None:
    """Fail clearly when no listed file can be read (``n_usable`` when already counted)."""
    if n_usable is None:
        n_usable = man.trip_file_manifest(files).where(F.col("usable")).limit(1).count()
    if n_usable == 0:
        raise ValueError("no usable trip file: every listed file is hidden, not csv or rejected")
