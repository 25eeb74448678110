"""Change detection: find the UTC days whose landed rows changed since a job last applied them.

An import is one logical date of a feed. For each import, a job's state table stores the version of
its files and a digest of its rows for every day they cover. Only imports whose files changed are
re-read, and only days whose digest differs count as changed, so compaction triggers no updates.
The state table also identifies which imports to read for a day, including late-arriving ones. Its
size is bounded by the number of calendar dates.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import Feed
from gridhouse.functions.keys import content_digest, logical_date
from gridhouse.functions.time import utc_day
from gridhouse.plans.models import staged
from gridhouse.session import materialized, map_concurrently, create_literal_df
from gridhouse.sources.landing import Landing
from gridhouse.sources.warehouse import Table, collect_distinct_days

# None represents rows with a null timestamp.
Days = set[date | None]

_LEDGER_SCHEMA = "source string, import_date date, version bigint, days array<struct<day: date, digest: string>>"
# Days being rewritten are recorded under this sentinel import date. It never exists in the landing
# zone, so those days are detected as changed after an interrupted run.
_UNFINISHED_SENTINEL = date.min


class _ImportState(NamedTuple):
    version: int | None
    digests: dict[date | None, str]


_MISSING_IMPORT = _ImportState(None, {})


class ImportChanges:
    """Detects changes between the feeds' imports up to `through` and those in a state table."""

    def __init__(
        self,
        landing: Landing,
        feeds: Collection[Feed],
        ledger: Table,
        through: date = date.max,
    ) -> None:
        self.landing = landing
        self.feeds = feeds
        self.ledger = ledger
        self._applied: dict[str, dict[date, _ImportState]] = {
            feed.name: {} for feed in feeds
        }
        for source, import_date, version, days in (
            ledger.read().collect() if ledger.exists() else ()
        ):
            self._applied[source][import_date] = _ImportState(version, dict(days))
        states = map_concurrently(
            landing.spark, lambda feed: self._survey(feed, through), feeds
        )
        self._landed = dict(zip(self._applied, states, strict=True))

    def days(self, *feeds: Feed) -> Days:
        """Return the days with inserted, deleted or updated rows in any of the feeds."""
        changed_days = set()
        for feed in feeds:
            applied, landed = self._applied[feed.name], self._landed[feed.name]
            for import_date in applied.keys() | landed.keys():
                old, new = (
                    state.get(import_date, _MISSING_IMPORT).digests
                    for state in (applied, landed)
                )
                changed_days.update(day for day, _ in old.items() ^ new.items())
        return changed_days

    def staged(self, feed: Feed, days: Days) -> DataFrame:
        """Return a feed's deduplicated rows for `days`, reading only imports that contain them."""
        imports = self._landed[feed.name]
        import_dates = [
            import_date
            for import_date in imports
            if days & imports[import_date].digests.keys()
        ]
        day_filter = F.coalesce(utc_day().isin(days - {None}), F.lit(False))
        if None in days:
            day_filter |= F.col("ts").isNull()
        return staged(self.landing.read(feed, import_dates).filter(day_filter), feed)

    def assume_applied(self, feed: Feed, but_for: Days) -> None:
        """Mark a feed's landed rows as applied, excluding the days in `but_for`."""
        self._applied[feed.name] = self._landed[feed.name] | self._unfinished(but_for)

    @contextmanager
    def applying(self) -> Iterator[None]:
        """Record the changed days as in progress on entry, and commit the imports on success."""
        for feed in self.feeds:
            self._applied[feed.name] |= self._unfinished(self.days(feed))
        self._record(self._applied)
        yield
        self._record(self._landed)

    @staticmethod
    def _unfinished(days: Days) -> dict[date, _ImportState]:
        return (
            {_UNFINISHED_SENTINEL: _ImportState(None, dict.fromkeys(days, ""))}
            if days
            else {}
        )

    def _survey(self, feed: Feed, through: date) -> dict[date, _ImportState]:
        self.landing.recover(feed)
        applied = self._applied[feed.name]
        landed = {
            import_date: _ImportState(version, {})
            for import_date, version in self.landing.versions(feed).items()
            if import_date <= through or import_date in applied
        }
        common_dates = landed.keys() & applied.keys()
        unchanged = {
            day: applied[day]
            for day in common_dates
            if applied[day].version == landed[day].version
        }
        rows = self.landing.read(feed, landed.keys() - unchanged.keys())
        digests = rows.groupBy(logical_date(), utc_day()).agg(
            content_digest(feed.staged_columns)
        )
        for import_date, day, digest in digests.collect():
            landed[import_date].digests[day] = digest
        return landed | unchanged

    def _record(self, state: dict[str, dict[date, _ImportState]]) -> None:
        records = [
            (source, import_date, version, list(digests.items()))
            for source, imports in state.items()
            for import_date, (version, digests) in imports.items()
        ]
        self.ledger.rebuild(
            create_literal_df(self.ledger.spark, records, _LEDGER_SCHEMA).coalesce(1)
        )


def replace_days(table: Table, rows: DataFrame, days: Days) -> None:
    """Overwrite the partitions for `days` with `rows`, clearing any day that has no new rows."""
    with materialized(rows) as new_df:
        table.overwrite(new_df, emptied=days - set(collect_distinct_days(new_df)))
