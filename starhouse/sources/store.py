"""Layer storage: documented tables that are replaced whole, and all-or-nothing publishing.

``overwrite_table`` is the simple sink: create the namespace if needed, replace
every row of a named table and attach table and column comments, so a rerun
never duplicates data.  Rows are written to a new version folder below the
table's base path and the table is repointed there; earlier versions are left
on storage for the caller's retention policy, never deleted here.

``LayerStore`` publishes a whole layer at once.  Each run writes its tables to
fresh version folders; only when every write has succeeded does it record a
manifest naming those versions and repoint the catalog tables.  A failure
before that point leaves the previously published layer readable and
unchanged, and rerunning simply writes new versions.  Parquet has no
multi-table transaction, so repointing is per table: a reader racing the
publish step may see a mix for a moment, never a half-written table.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments as StructField metadata, which the catalog stores with the table."""
    return df.select([
        F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
        for c in df.columns
    ])


def new_version() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None,
                table_comment: str | None = None) -> None:
    """Make external table ``name`` read the Parquet files at ``path``.

    An existing table with the same columns is pointed there in one step, so it can be read at any time, and its
    comments are brought up to date; only a table whose columns changed is created anew.  A managed table of that
    name is refused, since dropping it would delete its files.
    """
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.tableType == "MANAGED":
            raise RuntimeError(f"{name} is a managed table; refusing to replace it")
        columns = schema or spark.read.parquet(path).schema
        old = spark.table(name).schema
        if [(f.name, f.dataType) for f in old] == [(f.name, f.dataType) for f in columns]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(path)}'")
            for before, now in zip(old, columns):
                comment = now.metadata.get("comment")
                if comment and comment != before.metadata.get("comment"):
                    spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{now.name}` COMMENT '{_quote(comment)}'")
            if table_comment and table_comment != table.description:
                spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(table_comment)}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    kwargs = {"schema": schema} if schema is not None else {}
    if table_comment:
        kwargs["description"] = table_comment
    spark.catalog.createTable(name, path=path, source="parquet", **kwargs)


def overwrite_table(df: DataFrame, name: str, path: str, table_comment: str | None = None,
                    column_comments: dict[str, str] | None = None) -> str:
    """Make table ``name`` (``namespace.table``) hold exactly the rows of ``df``, with comments.

    The rows go to a new folder ``<path>/v=<version>``; returns that folder.
    """
    documented = with_comments(df, column_comments or {})
    version_path = f"{path.rstrip('/')}/v={new_version()}"
    documented.write.parquet(version_path)
    point_table(df.sparkSession, name, version_path, documented.schema, table_comment)
    return version_path


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at a new ``path`` and return the rows written, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(obs.get["rows"])


@dataclass
class Written:
    layer: str
    table: str
    path: str
    rows: int
    comment: str | None = None


class LayerStore:
    """Versioned tables below ``root``: ``<root>/<layer>/<table>/v=<run>`` plus a publish manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> str:
        return new_version()

    def write(self, layer: str, table: str, df: DataFrame, run: str, table_comment: str | None = None,
              column_comments: dict[str, str] | None = None) -> Written:
        path = f"{self.root}/{layer}/{table}/v={run}"
        rows = write_counted(with_comments(df, column_comments or {}), path)
        return Written(layer, table, path, rows, table_comment)

    MANIFEST_SCHEMA = "layer string, table_name string, path string, rows bigint, run string, number bigint"

    def _published(self) -> DataFrame:
        return self.spark.read.schema(self.MANIFEST_SCHEMA).json(f"{self.root}/_manifest")

    def _next_number(self) -> int:
        try:
            last = self._published().agg(F.max("number")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return (last or 0) + 1

    def publish(self, written: list[Written], run: str) -> None:
        """Record the manifest of this run, then repoint the catalog tables to the new versions.

        Manifests are numbered as they are recorded, so the latest publish wins however long its run took.
        """
        number = self._next_number()
        rows = [(w.layer, w.table, w.path, w.rows, run, number) for w in written]
        manifest = self.spark.createDataFrame(rows, self.MANIFEST_SCHEMA)
        manifest.coalesce(1).write.json(f"{self.root}/_manifest/publish={run}")
        for w in written:
            point_table(self.spark, f"{w.layer}.{w.table}", w.path, table_comment=w.comment)

    def current(self) -> DataFrame:
        """The latest published version of every table (layer, table_name, path, rows, run)."""
        latest = F.max_by(F.struct("path", "rows", "run"), F.struct("number", "run")).alias("latest")
        return self._published().groupBy("layer", "table_name").agg(latest).select("layer", "table_name", "latest.*")

    def table(self, layer: str, table: str) -> DataFrame:
        row = self.current().where((F.col("layer") == layer) & (F.col("table_name") == table)).first()
        if row is None:
            raise KeyError(f"{layer}.{table} has never been published")
        return self.spark.read.parquet(row["path"])
