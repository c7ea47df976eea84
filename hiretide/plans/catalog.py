"""Register warehouse tables in the Spark catalog and keep them in sync with the current release."""

from pyspark.sql import SparkSession

from hiretide.functions.sql import quoted
from hiretide.operators.marts import MART_BUILDERS
from hiretide.operators.staging import build_unified_view_sql
from hiretide.operators.vendors import VENDORS
from hiretide.schemas import RAW_COLUMNS, STAGED_COLUMNS, VERSION_KEY
from hiretide.sources.editions import VersionRegistry
from hiretide.sources.files import Location
from hiretide.sources.store import SnapshotStore
from hiretide.sources.warehouse import ALL_ROWS_PREDICATE, Release, Warehouse


def register_warehouse(
    release: Release, store: SnapshotStore, prefix: str = ""
) -> dict[str, dict[str, str]]:
    """Create or update the namespaces `<prefix>raw`, `<prefix>staging` and `<prefix>marts`.

    Raw and staged postings are views over the store's directories, so they copy no data and expose
    each day as soon as it is persisted. The marts are external tables over the release's files. The
    prefix is recorded in the warehouse so that `publish` can repoint them at every later release.

    Returns the qualified names of the registered tables and views, grouped by layer.
    """
    registry, prefixes = _load_registry(release.warehouse)
    if prefix not in prefixes:
        registry.publish(
            registry.latest_number() + 1, {"prefixes": [*prefixes, prefix]}
        )
    tables = _register_release(release, prefix)
    return {
        "raw": _register_raw(release, store, prefix) | {"skills": tables.pop("skills")},
        "staging": _register_staging(release, prefix),
        "marts": tables,
    }


def publish(release: Release) -> None:
    """Publish a release and update its warehouse's catalog tables to point at it."""
    release.publish()
    update_catalog(release)


def update_catalog(release: Release) -> None:
    """Point the catalog tables of every registered prefix at a release."""
    for prefix in _load_registry(release.warehouse)[1]:
        _register_release(release, prefix)


def _load_registry(warehouse: Warehouse) -> tuple[VersionRegistry, list[str]]:
    registry = VersionRegistry(warehouse.spark, f"{warehouse.root}/catalog")
    return registry, registry.latest()[1]["prefixes"] if registry.exists() else []


def _register_release(release: Release, prefix: str) -> dict[str, str]:
    raw_ns = _create_namespace(release, prefix + "raw")
    marts_ns = _create_namespace(release, prefix + "marts")
    namespaces = {"skills": raw_ns} | dict.fromkeys(MART_BUILDERS, marts_ns)
    qualified_names = {
        name: f"{ns}.{name}"
        for name, ns in namespaces.items()
        if name in release.entries
    }
    for name, qualified_name in qualified_names.items():
        _register_table(release, name, qualified_name)
    return qualified_names


def _register_raw(
    release: Release, store: SnapshotStore, prefix: str
) -> dict[str, str]:
    spark = release.spark
    raw_ns = _create_namespace(release, prefix + "raw")
    for name, table in (("snapshots", store.snapshots), ("payloads", store.payloads)):
        path = Location(spark, table.path).absolute().replace("`", "``")
        columns = ", ".join(table.read().columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW {raw_ns}.{name} AS SELECT {columns} FROM parquet.`{path}`"
        )
    spark.sql(
        f"""CREATE OR REPLACE VIEW {raw_ns}.postings AS SELECT {", ".join(RAW_COLUMNS)}
        FROM {raw_ns}.snapshots JOIN {raw_ns}.payloads USING ({", ".join(VERSION_KEY)})"""
    )
    return {"raw_postings": f"{raw_ns}.postings"}


def _register_staging(release: Release, prefix: str) -> dict[str, str]:
    raw_ns = _create_namespace(release, prefix + "raw")
    staging_ns = _create_namespace(release, prefix + "staging")
    views = {
        "unified_postings": build_unified_view_sql(
            f"{raw_ns}.snapshots", f"{raw_ns}.payloads"
        )
    }
    for vendor in VENDORS:
        views[f"stg_{vendor.name}_postings"] = f"""SELECT {", ".join(STAGED_COLUMNS)}
            FROM {staging_ns}.unified_postings WHERE ats = {quoted(vendor.name)}"""
    for name, query in views.items():
        release.spark.sql(f"CREATE OR REPLACE VIEW {staging_ns}.{name} AS {query}")
    return {name: f"{staging_ns}.{name}" for name in views}


def _create_namespace(release: Release, name: str) -> str:
    location = _location_clause(
        release.spark, f"{release.warehouse.root}/namespaces/{name}"
    )
    release.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` {location}")
    return f"`{name}`"


def _register_table(release: Release, name: str, qualified_name: str) -> None:
    """Register a table. A multi-layer table becomes a UNION ALL view over one table per layer."""
    layers = release.layers(name)
    if [predicate for predicate, _ in layers] == [ALL_ROWS_PREDICATE]:
        _register_layer(release, name, qualified_name, layers[0][1])
        return
    layer_queries = []
    for index, (predicate, paths) in enumerate(layers):
        _register_layer(release, name, f"{qualified_name}_layer{index}", paths)
        layer_queries.append(
            f"SELECT * FROM {qualified_name}_layer{index} WHERE {predicate}"
        )
    _drop_table_or_view(release.spark, qualified_name)
    release.spark.sql(
        f"CREATE VIEW {qualified_name} AS {' UNION ALL '.join(layer_queries)}"
    )


def _register_layer(
    release: Release, name: str, qualified_name: str, paths: dict[str, str]
) -> None:
    spark = release.spark
    entry = release.entries[name]
    create_sql = f"CREATE TABLE {qualified_name} ({entry['schema']}) USING parquet"
    _drop_table_or_view(spark, qualified_name)
    if not (partition_col := entry["partitioned_by"]):
        spark.sql(f"{create_sql} {_location_clause(spark, paths[''])}")
        return
    spark.sql(
        f"{create_sql} PARTITIONED BY ({partition_col}) {_location_clause(spark, release.warehouse.root)}"
    )
    partition_specs = [
        f"PARTITION ({partition_col} = {quoted(partition.partition('=')[2])}) {_location_clause(spark, path)}"
        for partition, path in paths.items()
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(partition_specs)}")


def _drop_table_or_view(spark: SparkSession, qualified_name: str) -> None:
    """Drop a table or view if it exists. All tables here are external, so data files are kept."""
    if spark.catalog.tableExists(qualified_name):
        is_view = spark.catalog.getTable(qualified_name).tableType == "VIEW"
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {qualified_name}")


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {quoted(Location(spark, path).absolute())}"
