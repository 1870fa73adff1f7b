"""Compaction of the streaming silver table, which cannot be rewritten in place.

The stream writes one file per city per minute and tracks them in a file sink metadata log that no
other job may modify. Completed days are therefore sealed: compacted into a few large files in a
separate copy, which readers use instead. A sealed day's small files are never read again and may
expire. The stream drops them from its log, so the log only covers the days that are still open.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.files import Location
from isotherm.functions.clock import date_from_parts
from isotherm.operators.frames import empty_frame, fingerprint
from isotherm.schemas import DATE_COLUMNS, OBSERVATION_KEY
from isotherm.sinks.table import RowMismatchError, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SealedSilver:
    """The `live` table, partitioned by processing time, and a compacted copy of completed days."""

    live: Table

    def read(self) -> DataFrame:
        """Read each row once: sealed days from the compacted copy and open days from `live`."""
        is_open = _is_partition_on_or_after(self._first_open_date())
        return (
            self._copy.read().filter(~is_open).union(self.live.read().filter(is_open))
        )

    def seal(self) -> None:
        """Compact all open days except the latest, which the stream is still writing.

        Readers switch to the compacted copy only after it is verified, so this can run concurrently
        with the stream and its readers, and is safe to retry if interrupted.
        """
        was_open = _is_partition_on_or_after(self._first_open_date())
        open_df = self.live.read().filter(was_open)
        min_date, max_date = open_df.agg(
            F.min(date_from_parts()), F.max(date_from_parts())
        ).first()
        if min_date == max_date:
            return
        is_complete = was_open & ~_is_partition_on_or_after(max_date.isoformat())
        self._copy.replace_partitions(open_df.filter(is_complete))
        if fingerprint(self._copy.read().filter(is_complete)) != fingerprint(
            open_df.filter(is_complete)
        ):
            raise RowMismatchError(f"the copy of {self.live.path} differs from it")
        (self._markers / max_date.isoformat()).touch()
        log.info("sealed the days of %s before %s", self.live.path, max_date)

    def sink_options(self, valid_for: timedelta) -> dict[str, str]:
        """Return sink options so that a stream started now expires only sealed files from its log.

        Retention is based on file age, and no file of an open day predates that day, so the options
        are safe only if the stream stops within `valid_for`. Nothing expires until a day is sealed.
        """
        if not self._markers.names():
            return {}
        open_since = datetime.fromisoformat(self._first_open_date()).replace(
            tzinfo=timezone.utc
        )
        age = max(datetime.now(timezone.utc) - open_since, timedelta(0))
        return {"retention": f"{(age + valid_for).total_seconds():.0f}s"}

    def for_rewriting(self) -> tuple[Table, DataFrame]:
        """Return the table that is safe to rewrite and the remaining rows still owned by a stream."""
        if not self.live.owned_by_stream and not self._markers.names():
            return self.live, empty_frame(self.live.spark, self.live.schema)
        self.seal()
        return self._copy, self.live.read().filter(
            _is_partition_on_or_after(self._first_open_date())
        )

    @property
    def _copy(self) -> Table:
        location = self.live.location / "_sealed/days"
        return Table(
            self.live.spark,
            location.path,
            self.live.schema,
            DATE_COLUMNS,
            OBSERVATION_KEY,
        )

    @property
    def _markers(self) -> Location:
        return self.live.location / "_sealed/before"

    def _first_open_date(self) -> str:
        return max(self._markers.names(), default=date.min.isoformat())


def _is_partition_on_or_after(start_date: str) -> Column:
    """Match partitions on or after `start_date`. Null dates also match, so are never sealed."""
    return F.coalesce(date_from_parts() >= F.lit(start_date).cast("date"), F.lit(True))
