"""Layered tables and views in the Spark catalog, stored as Parquet under one root directory."""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from wellmart.functions.text import literal, quoted
from wellmart.sources.scratch import get_shared_folder
from wellmart.sources.storage import StoragePath

# Stores the schema of a partitioned table, which has no Parquet files while it is empty.
_SCHEMA_FILE = "_schema.json"
# Marks a layer directory as created by a warehouse.
_LAYER_MARKER = "_wellmart_layer"
# Within a table directory: the revision directory prefix, the manifest of replaced partitions,
# and the marker written once the revision has been applied to the catalog.
_REVISION_PREFIX = "_revision_"
_REPLACED_FILE = "_replaced.json"
_APPLIED_MARKER = "_applied"

# Partition column used only for file layout. It is dropped when reading through the warehouse.
KEY_BUCKET = "key_bucket"
# Partitions are rewritten on every revision, and Snappy compresses their keys and hashes poorly.
_PARTITION_CODEC = "zstd"


class RelationDescription(NamedTuple):
    """Catalog comments for a relation and its columns."""

    text: str
    columns: Mapping[str, str]


EMPTY_DESCRIPTION = RelationDescription("", {})


class Warehouse:
    """Publishes relations named ``layer.name``, such as ``marts.dim_well``.

    A layer maps to the catalog schema ``<prefix><layer>``, and a table's files are stored in
    ``<root>/<layer>/<name>``. Prefixes isolate environments in a shared catalog.
    A table has at most one partition column, which must be a bigint.

    Replacing a table overwrites its files, so writes are restricted to layer directories created
    by a warehouse. Any other non-empty directory raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = StoragePath(spark, root).absolute()
        self.prefix = prefix
        self._ready_layers: set[str] = set()
        self._preparing = threading.Lock()

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, for runs that do not specify one."""
        name = f"wellmart_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{get_shared_folder(spark)}/{name}", prefix=f"{name}_")

    def name(self, relation: str) -> str:
        """Return the relation's schema-qualified SQL name."""
        name = self.prefix + relation
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(
                f"Expected layer.name in letters, digits and underscores: {name!r}"
            )
        return name

    def location(self, relation: str) -> str:
        """Return the directory where the warehouse writes this table."""
        return "/".join(
            [self.root, *self.name(relation).removeprefix(self.prefix).split(".")]
        )

    def export_path(self, name: str) -> str:
        """Return the output path for a human-readable report or sample."""
        return f"{self.root}/exports/{name}"

    def exists(self, relation: str) -> bool:
        """Return whether the relation exists, re-registering a table found only in storage."""
        return self.spark.catalog.tableExists(self.name(relation)) or self._recover(
            relation
        )

    def read(self, relation: str) -> DataFrame:
        """Read a table or view, raising ``LookupError`` if it has not been published."""
        if not self.exists(relation):
            raise LookupError(f"{self.name(relation)} has not been published")
        return self.spark.table(self.name(relation)).drop(KEY_BUCKET)

    def write(
        self,
        relation: str,
        df: DataFrame,
        partition_by: str | None = None,
        about: RelationDescription = EMPTY_DESCRIPTION,
        rebalance: bool = True,
    ) -> DataFrame:
        """Create or replace a table and read it back in the input column order.

        Without ``rebalance`` there is no shuffle, and each task writes a file per partition value.
        """
        self._prepare_layer(relation)
        self._refuse_managed_table(relation)
        if about.columns:
            fields = _add_column_comments(df.schema, about)
            df = df.select(
                *(col(f.name).alias(f.name, metadata=f.metadata) for f in fields)
            )
        if partition_by:
            # Rebalancing merges small partitions and splits large ones into well-sized files.
            output_df = df.hint("rebalance", partition_by) if rebalance else df
            writer = output_df.write.partitionBy(partition_by).option(
                "compression", _PARTITION_CODEC
            )
        else:
            writer = df.write
        writer.options(
            path=self.location(relation), partitionOverwriteMode="static"
        ).saveAsTable(self.name(relation), format="parquet", mode="overwrite")
        if about.text:
            self.spark.sql(
                f"COMMENT ON TABLE {self.name(relation)} IS {literal(about.text)}"
            )
        # The write refreshes only the DataFrame's session, which may differ (e.g. in a stream).
        self.spark.catalog.refreshTable(self.name(relation))
        stored_df = self.spark.table(self.name(relation))
        if partition_by:
            self._schema_file(relation).write_text(stored_df.schema.json())
        return stored_df.selectExpr(*df.columns).drop(KEY_BUCKET)

    def append(self, relation: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if needed."""
        if self.exists(relation):
            df.write.insertInto(self.name(relation))
        else:
            self.write(relation, df)

    def empty(self, relation: str, partition_by: str | None = None) -> None:
        """Truncate a table if it exists."""
        if self.exists(relation):
            empty_df = self.spark.createDataFrame([], self.read(relation).schema)
            self.write(relation, empty_df, partition_by)

    def add_columns(self, relation: str, schema: StructType, partition_by: str) -> None:
        """Create a partitioned table or add its missing columns, without rewriting data files."""
        name = self.name(relation)
        if not self.exists(relation):
            full_schema = StructType([*schema, StructField(partition_by, LongType())])
            self._schema_file(relation).write_text(full_schema.json())
            self._declare_partitioned(relation, full_schema, partition_by)
        existing_columns = self.spark.table(name).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({_format_columns_ddl(new_fields)})"
            )
        self._schema_file(relation).write_text(self.spark.table(name).schema.json())

    def revise_partitions(
        self,
        relation: str,
        df: DataFrame,
        partition_by: str,
        values: Sequence[int | None],
    ) -> None:
        """Replace the given partitions with ``df``, which may read from the same table.

        Data is written to a new revision directory, which is committed once its manifest is fully
        written. Superseded files are retained until the table is next replaced.
        """
        revision_dir = f"{self.location(relation)}/{_REVISION_PREFIX}{len(self._revisions(relation)):08}"
        df.write.parquet(
            revision_dir, partitionBy=partition_by, compression=_PARTITION_CODEC
        )
        StoragePath(self.spark, f"{revision_dir}/{_REPLACED_FILE}").write_text(
            json.dumps(values)
        )
        self.finish_revision(relation, partition_by)

    def finish_revision(self, relation: str, partition_by: str) -> None:
        """Apply a table's latest revision to the catalog, unless it is already applied."""
        for revision_dir in self._revisions(relation)[-1:]:
            applied_marker = StoragePath(
                self.spark, f"{revision_dir}/{_APPLIED_MARKER}"
            )
            if not applied_marker.exists() and self.exists(relation):
                self._point_at(relation, partition_by, revision_dir)
                applied_marker.write_text("")

    def write_partition(
        self, relation: str, df: DataFrame, partition_by: str, value: int | None
    ) -> None:
        """Overwrite one partition with ``df``, which may be empty."""
        self._prepare_layer(relation)
        df.drop(partition_by).write.parquet(
            f"{self.location(relation)}/{_format_partition_folder(partition_by, value)}",
            mode="overwrite",
        )
        schema = df.withColumn(partition_by, lit(None).cast("bigint")).schema
        self._declare_partitioned(relation, schema, partition_by)
        self.spark.sql(
            f"ALTER TABLE {self.name(relation)} ADD IF NOT EXISTS {_format_partition_spec(partition_by, value)}"
        )
        self.spark.catalog.refreshTable(self.name(relation))

    def last_complete_partition(self, relation: str, partition_by: str) -> int:
        """Return the highest partition value fully written by ``write_partition``."""
        table_dir = self.location(relation)
        prefix = f"{partition_by}="
        names = StoragePath(self.spark, table_dir).names()
        values = (
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        for value in sorted(values, reverse=True):
            if StoragePath(
                self.spark, f"{table_dir}/{prefix}{value}/_SUCCESS"
            ).exists():
                return value
        raise LookupError(f"{self.name(relation)} has no complete partition")

    def attach(
        self,
        relation: str,
        path: str,
        schema_ddl: str | None = None,
        about: RelationDescription = EMPTY_DESCRIPTION,
    ) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        self._prepare_layer(relation)
        name = self.name(relation)
        location = literal(StoragePath(self.spark, path).absolute())
        fields = (
            _add_column_comments(StructType.fromDDL(schema_ddl), about)
            if schema_ddl
            else None
        )
        self._refuse_managed_table(relation)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} {f'({_format_columns_ddl(fields)})' if fields else ''} USING parquet "
            f"{_format_comment_clause(about.text)} LOCATION {location}"
        )

    def publish_view(
        self,
        relation: str,
        query: str,
        about: RelationDescription = EMPTY_DESCRIPTION,
        **sources: str,
    ) -> DataFrame:
        """Create or replace a view. Each ``{placeholder}`` in the query names a source relation."""
        self._prepare_layer(relation)
        if missing := [
            source for source in sources.values() if not self.exists(source)
        ]:
            raise LookupError(
                f"{relation} needs {', '.join(missing)} to be published first"
            )
        query = query.format(
            **{key: self.name(source) for key, source in sources.items()}
        )
        view_spec = self.name(relation)
        if about.columns:
            columns = self.spark.sql(query).columns
            view_spec += f" ({', '.join(f'{c} {_format_comment_clause(about.columns.get(c))}' for c in columns)})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_spec} {_format_comment_clause(about.text)} AS {query}"
        )
        return self.spark.table(self.name(relation))

    def _revisions(self, relation: str) -> list[str]:
        location = self.location(relation)
        names = StoragePath(self.spark, location).names()
        return [
            f"{location}/{name}" for name in names if name.startswith(_REVISION_PREFIX)
        ]

    def _point_at(self, relation: str, partition_by: str, revision_dir: str) -> None:
        manifest = StoragePath(self.spark, f"{revision_dir}/{_REPLACED_FILE}")
        # A missing or truncated manifest means the revision was never committed.
        if not (
            manifest.exists() and (manifest_json := manifest.read_text()).endswith("]")
        ):
            return
        name = self.name(relation)
        entries = StoragePath(self.spark, revision_dir).names()
        specs = {
            _format_partition_spec(partition_by, v): _format_partition_folder(
                partition_by, v
            )
            for v in json.loads(manifest_json)
        }
        # The table is external, so dropping partitions does not delete their files.
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs)}")
        if partitions_to_add := [
            f"{spec} LOCATION {literal(f'{revision_dir}/{partition_dir}')}"
            for spec, partition_dir in specs.items()
            if partition_dir in entries
        ]:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions_to_add)}")
        self.spark.catalog.refreshTable(name)

    def _schema_file(self, relation: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location(relation)}/{_SCHEMA_FILE}")

    def _prepare_layer(self, relation: str) -> None:
        schema = self.name(relation).partition(".")[0]
        layer_dir = self.location(relation).rpartition("/")[0]
        with self._preparing:
            if schema in self._ready_layers:
                return
            entries = StoragePath(self.spark, layer_dir).names()
            if not entries:
                StoragePath(self.spark, f"{layer_dir}/{_LAYER_MARKER}").write_text("")
            elif _LAYER_MARKER not in entries:
                raise FileExistsError(
                    f"{layer_dir} is no warehouse layer: it holds {entries[0]}"
                )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(layer_dir)}"
            )
            self._ready_layers.add(schema)

    def _refuse_managed_table(self, relation: str) -> None:
        """Reject managed tables, as replacing one deletes its data. Warehouse tables are external."""
        catalog = self.spark.catalog
        name = self.name(relation)
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED":
            raise FileExistsError(f"{name} exists and is no warehouse table")

    def _declare_partitioned(
        self, relation: str, schema: StructType, partition_by: str
    ) -> None:
        name = self.name(relation)
        if not self.spark.catalog.tableExists(name):
            self._prepare_layer(relation)
            self.spark.sql(
                f"CREATE TABLE {name} ({_format_columns_ddl(schema)}) USING parquet "
                f"PARTITIONED BY ({partition_by}) LOCATION {literal(self.location(relation))}"
            )
            self.spark.catalog.recoverPartitions(name)

    def _recover(self, relation: str) -> bool:
        """Register a table that an earlier application wrote without a persistent metastore."""
        location = self.location(relation)
        entries = StoragePath(self.spark, location).names()
        if _SCHEMA_FILE in entries:
            schema = StructType.fromJson(
                json.loads(self._schema_file(relation).read_text())
            )
            self._declare_partitioned(relation, schema, schema.names[-1])
            for revision_dir in self._revisions(relation):
                self._point_at(relation, schema.names[-1], revision_dir)
        elif partitions := [entry for entry in entries if "=" in entry]:
            column = partitions[0].partition("=")[0]
            stored_df = self.spark.read.parquet(location)
            typed_df = stored_df.withColumn(column, col(column).cast("bigint"))
            self._declare_partitioned(relation, typed_df.schema, column)
        elif "_SUCCESS" in entries and len(entries) > 1:
            self.attach(relation, location)
        else:
            return False
        return True


def _format_partition_folder(column: str, value: int | None) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _format_partition_spec(column: str, value: int | None) -> str:
    return f"PARTITION ({column} = {'NULL' if value is None else value})"


def _format_comment_clause(text: str | None) -> str:
    return f"COMMENT {literal(text)}" if text else ""


def _add_column_comments(
    schema: StructType, about: RelationDescription
) -> list[StructField]:
    column_metadata = {name: {"comment": text} for name, text in about.columns.items()}
    return [
        StructField(f.name, f.dataType, metadata=column_metadata.get(f.name))
        for f in schema
    ]


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(f.name)} {f.dataType.simpleString()} {_format_comment_clause(f.metadata.get('comment'))}"
        for f in fields
    )
