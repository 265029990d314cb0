"""The layered lake over one folder of raw tables.

``Lake`` wires the operators into the bronze → silver → gold chain. Every
layer is a lazily built DataFrame, so a job only plans what it asks for and
Catalyst prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmesh.operators import features, incidents, mesh, registry
from riskmesh.session import ensure_checkpoint_dir, get_secret
from riskmesh.sources import lakeio, workbooks


class Lake:
    """Raw tables under ``root`` (``<root>/<name>.parquet``) and every layer derived from them."""

    _open: dict[tuple, "Lake"] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Lake":
        """The session's lake over ``root``: layers materialised once are reused by later jobs.

        Keyed by session, configured secrets, folder and its files' sizes and times, so
        a new key, a new session or changed input builds fresh layers.
        """
        import os
        secrets = tuple(spark.conf.get(f"spark.riskmesh.secret.{n}", None) or os.environ.get(f"RISKMESH_{n.upper()}")
                        for n in ("pepper", "salt"))
        key = (spark.sparkContext.applicationId, root.rstrip("/"), secrets)
        version = lakeio.input_version(spark, root)
        if key not in cls._open or cls._open[key].version != version:
            cls._open[key] = cls(spark, root)
            cls._open[key].version = version
        return cls._open[key]

    def __init__(self, spark: SparkSession, root: str, pepper: str | None = None, salt: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pepper = pepper
        self._salt = salt
        self.version = ""
        self.derived: dict[str, object] = {}
        ensure_checkpoint_dir(spark)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def wide_table(self, name: str) -> DataFrame:
        """A fact table for row-heavy work, spread over at least the session's parallelism.

        A small input that lands in one file split would otherwise run every
        per-row rule in a single task; large inputs already have many splits
        and are left as they are, with no extra shuffle.
        """
        df = self.table(name)
        target = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            # Small enough to sit in few splits, so one checkpointed copy is cheap and every
            # consumer reads the spread copy instead of repeating the shuffle.
            df = self.materialize(df.repartition(target))
        return df

    @property
    def pepper(self) -> str:
        return self._pepper or get_secret(self.spark, "pepper")

    @property
    def salt(self) -> str:
        return self._salt or get_secret(self.spark, "salt")

    # --- reports -------------------------------------------------------------
    @cached_property
    def report_cells(self) -> DataFrame:
        return self.wide_table("report_cells")

    @cached_property
    def sheet_headers(self) -> DataFrame:
        return workbooks.sheet_headers(self.report_cells)

    @cached_property
    def sheet_mappings(self) -> DataFrame:
        """One small row per sheet, read by every report job: computed once."""
        return self.materialize(workbooks.sheet_mappings(self.sheet_headers))

    @cached_property
    def report_rows(self) -> DataFrame:
        return workbooks.report_rows(self.report_cells, self.small_side(self.sheet_mappings))

    # --- mesh ----------------------------------------------------------------
    @cached_property
    def sectors(self) -> DataFrame:
        return mesh.census_sectors(self.table("census_rows"))

    @cached_property
    def faces(self) -> DataFrame:
        return mesh.street_faces_clean(self.wide_table("street_faces"))

    @cached_property
    def faces_with_census(self) -> DataFrame:
        return mesh.faces_with_census(self.faces, self.sectors)

    @cached_property
    def faces_in_cells(self) -> DataFrame:
        """Mesh-sized and read by naming, social, gazetteer and lookups: computed once."""
        return self.materialize(mesh.place_in_cells(self.faces_with_census))

    @cached_property
    def anchors(self) -> DataFrame:
        return mesh.cell_anchor(self.faces_in_cells)

    @cached_property
    def pip(self) -> DataFrame:
        return mesh.point_in_polygon(self.anchors, self.table("neighbourhoods"))

    @cached_property
    def naming(self) -> DataFrame:
        """One row per cell, read by every named product: computed once."""
        return self.materialize(mesh.cell_naming(self.anchors, self.pip))

    @cached_property
    def cell_names(self) -> DataFrame:
        return mesh.cell_names(self.naming)

    @cached_property
    def faces_named(self) -> DataFrame:
        return mesh.named_faces(self.faces_in_cells, self.naming)

    @cached_property
    def gazetteer_entries(self) -> DataFrame:
        return mesh.gazetteer_entries(self.faces_named)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return mesh.nest_gazetteer(self.gazetteer_entries)

    @cached_property
    def cell_social(self) -> DataFrame:
        return mesh.cell_social(self.faces_in_cells)

    @cached_property
    def street_lookup(self) -> DataFrame:
        """Mesh-sized; the prefix and neighbourhood lookups derive from it: computed once."""
        return self.materialize(mesh.street_lookup(self.faces_named))

    @cached_property
    def prefix_lookup(self) -> DataFrame:
        return mesh.prefix_lookup(self.street_lookup)

    @cached_property
    def neighbourhood_lookup(self) -> DataFrame:
        return mesh.neighbourhood_lookup(self.street_lookup)

    # --- registry ------------------------------------------------------------
    @cached_property
    def registry_rows(self) -> DataFrame:
        return registry.registry_rows(self.wide_table("establishments"), self.table("postcodes"))

    @cached_property
    def business_mix(self) -> DataFrame:
        return registry.business_mix_long(self.registry_rows, self.cell_names)

    @cached_property
    def cell_universe(self) -> DataFrame:
        return registry.cell_universe(self.business_mix, self.cell_social, self.cell_names)

    # --- incidents -----------------------------------------------------------
    def small_side(self, df: DataFrame) -> DataFrame:
        return lakeio.small_side(df)

    @cached_property
    def lookups(self) -> list[DataFrame]:
        """Where streets, street prefixes and neighbourhoods lie."""
        return [self.small_side(df) for df in (self.street_lookup, self.materialize(self.prefix_lookup), self.materialize(self.neighbourhood_lookup))]

    @cached_property
    def geocoded(self) -> DataFrame:
        return incidents.geocode(self.report_rows, *self.lookups)

    @cached_property
    def incidents(self) -> DataFrame:
        return incidents.trusted_incidents(self.geocoded, self.pepper)

    @cached_property
    def funnel(self) -> DataFrame:
        return incidents.geocode_funnel(self.geocoded)

    @cached_property
    def incidents_checkpointed(self) -> DataFrame:
        """The incident layer computed once: the gold layer reads it for rows and for lag statistics."""
        return self.materialize(self.incidents)

    # --- gold ----------------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return features.enriched_incidents(self.incidents_checkpointed)

    @cached_property
    def cell_year_stats(self) -> DataFrame:
        return features.cell_year_stats(self.enriched)

    @cached_property
    def training(self) -> DataFrame:
        """Cells' features come to the incidents, which stay where they are: some cells have a large share of them."""
        universe, stats = (self.small_side(self.materialize(df)) for df in (self.cell_universe, self.cell_year_stats))
        return features.training_table(self.incidents_checkpointed, universe, stats)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Cut lineage by writing to the shared checkpoint folder (survives lost executors)."""
        return lakeio.stored(df)

    def count_distinct_approx(self, df: DataFrame, cols: list[str], rsd: float = 0.01) -> int:
        return df.select(F.approx_count_distinct(F.struct(*cols), rsd)).first()[0]
