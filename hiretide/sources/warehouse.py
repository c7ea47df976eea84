"""Versioned warehouse in which sets of tables are published atomically as releases.

Data files are immutable. A release maps each partition of each table to a folder, so the next
release can replace a few partitions and reuse the rest.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hiretide.errors import MissingInputError
from hiretide.sources.editions import VersionRegistry
from hiretide.sources.files import Location
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.small import create_small_df

ALL_ROWS_PREDICATE = "true"


class Warehouse(VersionRegistry):
    """A folder of releases. An interrupted or failed build leaves the current release in place."""

    def current(self) -> Release:
        return Release(self, *self.latest())

    def draft(self) -> Release:
        """Start the next release with no tables."""
        return Release(self, self.latest_number() + 1, {})

    def revision(self) -> Release:
        """Start the next release from the current release's tables, if any."""
        version, entries = self.latest() if self.exists() else (0, {})
        return Release(self, version + 1, entries)


class Release:
    """A single version of the warehouse.

    Each manifest entry records a table's `folder`, `schema`, `partitioned_by` column and `layers`.
    A layer maps partitions to their version folders (`editions`) and has a `where` predicate that
    selects its live rows. A table has multiple layers only between `replace_rows` and the next
    `write`.
    """

    def __init__(self, warehouse: Warehouse, version: int, entries: dict[str, dict]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = version
        self.entries = entries

    def read(self, name: str, partition_values: Collection | None = None) -> DataFrame:
        """Read a table, optionally pruning to the given partitions before listing any files."""
        entry = self._entry(name)
        empty_df = create_small_df(self.spark, [], entry["schema"])
        reader = self.spark.read.schema(entry["schema"]).option(
            "basePath", self._root(name)
        )
        layer_dfs = [
            reader.parquet(*paths.values())
            .filter(predicate)
            .selectExpr(*empty_df.columns)
            for predicate, paths in self.layers(name, partition_values)
            if paths
        ]
        return reduce(DataFrame.union, layer_dfs or [empty_df])

    def layers(
        self, name: str, partition_values: Collection | None = None
    ) -> list[tuple[str, dict]]:
        """Return each layer's predicate and paths, keyed by `column=value` ('' if unpartitioned)."""
        selected_partitions = (
            None
            if partition_values is None
            else self._partition_names(name, partition_values)
        )
        return [
            (
                layer["where"],
                {
                    partition: f"{self._root(name)}/{version_folder}/{partition}".rstrip(
                        "/"
                    )
                    for partition, version_folder in layer["editions"].items()
                    if selected_partitions is None or partition in selected_partitions
                },
            )
            for layer in self._entry(name)["layers"]
        ]

    def paths(self, name: str, partition_values: Collection | None = None) -> set[str]:
        """Return the folders that `read` would scan."""
        return {
            path
            for _, paths in self.layers(name, partition_values)
            for path in paths.values()
        }

    def write(
        self,
        name: str,
        df: DataFrame,
        partitioned_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Write a table to a new folder, replacing any table of the same name in this release."""
        self.entries[name] = {
            "folder": f"tables/{name}",
            "schema": _get_schema_ddl(df),
            "partitioned_by": partitioned_by,
            "layers": [],
        }
        self.append(name, df, rebalance)

    def append(self, name: str, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df` to a table in this release."""
        entry = self._entry(name)
        version_folder = f"edition=r{self.warehouse.unused_name(self.number)}"
        path = f"{self._root(name)}/{version_folder}"
        partition_column = entry["partitioned_by"]
        ParquetTable(self.spark, path, entry["schema"], partition_column).append(
            df, rebalance
        )
        partitions = (
            [n for n in Location(self.spark, path).names() if "=" in n]
            if partition_column
            else [""]
        )
        new_partitions = dict.fromkeys(partitions, version_folder)
        layers = entry["layers"]
        if (
            not layers
            or layers[-1]["where"] != ALL_ROWS_PREDICATE
            or new_partitions.keys() & layers[-1]["editions"]
        ):
            layers.append({"where": ALL_ROWS_PREDICATE, "editions": {}})
        layers[-1]["editions"] |= new_partitions

    def replace_partitions(
        self,
        name: str,
        partition_values: Collection,
        df: DataFrame,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions with `df`."""
        for layer in self._entry(name)["layers"]:
            for partition in self._partition_names(name, partition_values):
                layer["editions"].pop(partition, None)
        self.append(name, df, rebalance)

    def replace_rows(
        self, name: str, condition: str, df: DataFrame, rebalance: bool = True
    ) -> None:
        """Replace the rows matching `condition` with `df`, without rewriting existing files."""
        for layer in self._entry(name)["layers"]:
            layer["where"] += f" AND ({condition}) IS NOT TRUE"
        self.append(name, df, rebalance)

    def expose(self, name: str, source_table: str, columns: Sequence[str]) -> None:
        """Register a projection of an existing table under another name, without copying data."""
        projected_df = self.read(source_table).selectExpr(*columns)
        self.entries[name] = {
            **self.entries[source_table],
            "schema": _get_schema_ddl(projected_df),
        }

    def publish(self) -> None:
        """Make this the current release. Fails if a concurrent job has published first."""
        self.warehouse.publish(self.number, self.entries)

    def _entry(self, name: str) -> dict:
        if name not in self.entries:
            raise MissingInputError(
                f"the warehouse at {self.warehouse.root} has no table {name}"
            )
        return self.entries[name]

    def _root(self, name: str) -> str:
        return f"{self.warehouse.root}/{self._entry(name)['folder']}"

    def _partition_names(self, name: str, partition_values: Collection) -> set[str]:
        return {
            f"{self._entry(name)['partitioned_by']}={value}"
            for value in partition_values
        }


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
