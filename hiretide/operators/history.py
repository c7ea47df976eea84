"""Views over the stored posting history, used as inputs to the marts and analyses."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.functions.sql import date_literal, to_columns, quoted
from hiretide.operators.grouping import (
    pack_days_by_week,
    join_group_aggregates,
    prefilter_by_key_hash,
    unfold_days,
)
from hiretide.operators.staging import (
    DESCRIPTION_COLUMN,
    SHORT_FIELDS,
    select_vendor_columns,
    parse_versions,
)
from hiretide.operators.storage import join_blank_payloads
from hiretide.operators.vendors import IS_SUPPORTED_VENDOR, VENDORS
from hiretide.schemas import SNAPSHOT_COLUMNS, VERSION_KEY
from hiretide.sources.scratch import materialize
from hiretide.sources.small import collect_distinct_dates
from hiretide.sources.store import SnapshotStore

# Snapshot columns that describe a version, excluding its observation date and time.
OBSERVATION_COLUMNS = ("ats", "company_token", "company_name", "segment", "posting_id")


@dataclass
class PostingHistory:
    """Snapshots and their payloads.

    Parsed postings include the title and its derived labels, the requested `fields` and, if a
    taxonomy is given, the skill `matches` found in the description.
    """

    snapshots: DataFrame
    payloads: DataFrame
    taxonomy: DataFrame | None = None
    fields: Collection[str] = SHORT_FIELDS
    _: KW_ONLY
    # The payload rows to parse (defaults to `payloads`), and the parsed result if precomputed.
    to_parse: DataFrame | None = None
    parsed: DataFrame | None = None
    # The result of `weeks`, if precomputed.
    folded: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.to_parse is None:
            self.to_parse = self.payloads

    @classmethod
    def in_store(
        cls,
        store: SnapshotStore,
        taxonomy: DataFrame | None = None,
        fields: Collection[str] = SHORT_FIELDS,
    ) -> PostingHistory:
        """Load the history from the current state of a store."""
        snapshots = store.snapshots.read()
        payloads = store.payloads.read()
        return cls(
            snapshots,
            payloads,
            taxonomy,
            fields,
            to_parse=store.payloads.spread(payloads),
        )

    def with_snapshots(self, snapshots: DataFrame) -> PostingHistory:
        """Return a copy with different snapshots, such as a single batch, and the same payloads."""
        return replace(self, snapshots=snapshots, folded=None)

    def untagged(self) -> PostingHistory:
        """Return a copy without the taxonomy, to avoid reading descriptions."""
        return replace(self, taxonomy=None)

    def until(self, as_of_date: date | None) -> PostingHistory:
        """Return the history up to and including the given date."""
        return self.with_snapshots(
            self.snapshots.filter(f"snapshot_date <= {date_literal(as_of_date)}")
        )

    def latest_day(self) -> PostingHistory:
        """Filter to the latest date, which holds the open postings and their current attributes."""
        latest_snapshots = self.snapshots.filter(
            f"snapshot_date = {date_literal(self.latest_date)}"
        )
        latest_history = self.with_snapshots(latest_snapshots)
        latest_history.latest_date = self.latest_date
        return latest_history

    def narrowed(self, key: Sequence[str] = VERSION_KEY) -> PostingHistory:
        """Return a copy whose payloads are prefiltered by the snapshot keys before parsing.

        Useful when querying a few days of a long history, especially if descriptions are read.
        """
        if self.parsed is not None:
            return self
        snapshot_keys = self.listed().selectExpr(*key)
        filtered = replace(
            self, to_parse=prefilter_by_key_hash(self.to_parse, snapshot_keys)
        )
        if "latest_date" in vars(self):
            filtered.latest_date = self.latest_date
        return filtered

    def parsed_once(self) -> PostingHistory:
        """Return the history with its parsed versions materialized for reuse."""
        if self.parsed is not None:
            return self
        return replace(self, parsed=materialize(self.versions, "zstd"))

    def only_tagged(self) -> PostingHistory:
        """Prune most versions that match no skill, and their snapshots, from a parsed history.

        Useful for small taxonomies, since the pruned rows don't contribute to the skill fact table.
        """
        is_tagged = " OR ".join(
            f"array_size({vendor.name}_matches) > 0" for vendor in VENDORS
        )
        tagged = self.parsed.filter(is_tagged)
        tagged_snapshots = prefilter_by_key_hash(
            self.snapshots, tagged.selectExpr(*VERSION_KEY)
        )
        return replace(self.with_snapshots(tagged_snapshots), parsed=tagged)

    def folded_once(self) -> PostingHistory:
        """Return a copy with `weeks` materialized, so that several marts can share it."""
        return replace(self, folded=materialize(self.weeks(), "zstd"))

    @cached_property
    def versions(self) -> DataFrame:
        """The result of `parse_versions`."""
        if self.parsed is not None:
            return self.parsed
        return parse_versions(self.to_parse, self.taxonomy, self.fields)

    @cached_property
    def latest_date(self) -> date | None:
        """The latest date in `sightings`, or None if it is empty."""
        # Fast path: a row on the max date almost always has a stored payload, which avoids a join.
        ((max_date,),) = self.snapshots.selectExpr("max(snapshot_date)").collect()
        latest_snapshots = self.listed().filter(
            f"snapshot_date = {date_literal(max_date)}"
        )
        for payload_hash, key in (
            latest_snapshots.selectExpr(*VERSION_KEY).orderBy("payload_hash").take(1)
        ):
            version_filter = (
                f"payload_hash = {quoted(payload_hash)} AND posting_key = {quoted(key)}"
            )
            if self.payloads.filter(version_filter).count():
                return max_date
        return max(self.dates, default=None)

    @cached_property
    def dates(self) -> list[date]:
        """The distinct dates in `sightings`, in ascending order."""
        return collect_distinct_dates(self.live_days())

    def listed(self) -> DataFrame:
        """Return the snapshot rows that have a posting key and a supported vendor."""
        return self.snapshots.filter(
            f"posting_key IS NOT NULL AND {IS_SUPPORTED_VENDOR}"
        )

    def sightings(self) -> DataFrame:
        """Return the `listed` rows that have a stored payload, without parsing JSON."""
        return self._stored(self.listed())

    def live_days(self) -> DataFrame:
        """Return one row per distinct version and date in `sightings`."""
        return unfold_days(self._stored(pack_days_by_week(self.listed(), VERSION_KEY)))

    def day_digests(self) -> DataFrame:
        """Compute the row count and checksum of `unified` per date, without parsing JSON."""
        stored = self.payloads if self.parsed is None else self.parsed
        blank_payloads = stored.selectExpr(*VERSION_KEY, "'' AS payload")
        digest = f"CAST(xxhash64({', '.join(SNAPSHOT_COLUMNS)}) AS DECIMAL(20))"
        row_digests = self.listed().selectExpr(
            *VERSION_KEY, "snapshot_date", f"{digest} AS digest"
        )
        by_date = join_blank_payloads(row_digests, blank_payloads).groupBy(
            "snapshot_date"
        )
        return by_date.agg(
            *to_columns("count(*) AS row_count", "sum(digest) AS digest")
        )

    def unified(self) -> DataFrame:
        """Return one row per posting and day in the common schema.

        Duplicates in either table fan out in the join.
        """
        return self.expand(self.listed().selectExpr("*", "1 AS posting_count"))

    def listed_weeks(self) -> DataFrame:
        """Return `listed` packed by week, with the latest `fetched_at` of each row's last day.

        Rows with a null date are kept under a null week.
        """
        weekday = "nvl(weekday(snapshot_date), 0)"
        fetch_times = (
            f"max(IF({weekday} = {n}, fetched_at, NULL))" for n in reversed(range(7))
        )
        last_fetch = f"coalesce({', '.join(fetch_times)}) AS fetched_at"
        return pack_days_by_week(
            self.listed(),
            [*VERSION_KEY, *OBSERVATION_COLUMNS],
            last_fetch,
            weekday=weekday,
        )

    def weeks(self) -> DataFrame:
        """Return `unified` packed by week, as in `listed_weeks`."""
        return self.expand(self.listed_weeks()) if self.folded is None else self.folded

    def counted(self, *company_columns: str) -> DataFrame:
        """Return `unified` for aggregation, with duplicate snapshots collapsed into `posting_count`.

        Of the snapshot columns, only the keys, the date and `company_columns` are kept.
        """
        keys = [*VERSION_KEY, "ats", "company_token", *company_columns]
        return unfold_days(self.expand(pack_days_by_week(self.listed(), keys)))

    def per_version(self, *aggregates: str) -> DataFrame:
        """Return `unified` with snapshots pre-aggregated per version before the join."""
        agg_df = (
            self.listed()
            .groupBy(*VERSION_KEY, "ats", "company_token")
            .agg(*to_columns(*aggregates))
        )
        return self.expand(agg_df)

    def expand(self, df: DataFrame) -> DataFrame:
        """Join rows with a version key, `ats` and `company_token` to each stored copy of the version."""
        # Use a sort-merge join: with a broadcast join, codegen would re-parse a version per joined row.
        versions = self.versions.hint("merge") if self.parsed is None else self.parsed
        return select_vendor_columns(df.join(versions, VERSION_KEY))

    def describe(self, df: DataFrame, digests: bool = False) -> DataFrame:
        """Join like `expand`, but deduplicate the versions first to avoid fan-out.

        With `digests`, descriptions are hashed so they can be compared without shuffling the text.
        """
        versions = self.versions
        if digests:
            description_columns = [
                name for name in versions.columns if name.endswith(DESCRIPTION_COLUMN)
            ]
            versions = versions.withColumns(
                {name: F.sha2(name, 256) for name in description_columns}
            )
        return select_vendor_columns(
            df.join(versions.dropDuplicates(VERSION_KEY), VERSION_KEY)
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        stored_keys = self.payloads.selectExpr(*VERSION_KEY).distinct()
        return join_group_aggregates(df, stored_keys, VERSION_KEY, "left_semi")
