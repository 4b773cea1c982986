"""The study pipeline as lazily built DataFrames.

``Study`` wires the operators into the stages of the analysis:

    raw observations -> clean rows -> zone -> bundle -> price index
    income -> study state and listed zips -> weighted income
    zone price level + weighted income -> panel -> per-bundle correlation

Each property builds a DataFrame plan on first use and reuses the same plan
object afterwards, so a job that needs several stages describes one plan and
Spark's optimizer sees the whole of it. Nothing is cached or collected.
The observation input may be replaced (one month, a sample, deduplicated
records, one streamed batch) while every dimension stays the same.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, income, pricing, zones
from ..sources.tables import StudyTables


class Study:
    def __init__(self, spark: SparkSession, data_dir: str,
                 observations: DataFrame | None = None, state: str = income.STUDY_STATE,
                 zone_rule: str = "cell", tables: StudyTables | None = None):
        if zone_rule not in ("cell", "polygon"):
            raise ValueError("zone_rule must be 'cell' or 'polygon'")
        self.spark = spark
        self.tables = tables or StudyTables(spark, data_dir)
        self._observations = observations
        self.state = state
        self.zone_rule = zone_rule

    # ------------------------------------------------------------ inputs
    @cached_property
    def raw(self) -> DataFrame:
        """Raw observation records, as delivered."""
        return self._observations if self._observations is not None else self.tables.observations

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self.tables.taxonomy

    # ------------------------------------------------------------ zones
    @cached_property
    def zips(self) -> DataFrame:
        """Listed zips: distinct trimmed zip texts of the study list."""
        return zones.listed_zips(self.tables.study_zones)

    @cached_property
    def cells(self) -> DataFrame:
        """Listed zips with centroid and coordinate text keys."""
        return zones.geocode_cells(self.zips, self.tables.centroids)

    # ------------------------------------------------------------ observations
    @cached_property
    def clean(self) -> DataFrame:
        """Clean rows with parsed ``price`` and the clean table's columns."""
        return cleaning.clean_observations(self.raw)

    @cached_property
    def clean_raw(self) -> DataFrame:
        """Clean rows with every raw column kept, plus ``price``."""
        return cleaning.clean_observations(self.raw, keep_raw=True)

    @cached_property
    def listed_polygons(self) -> DataFrame:
        """Boundary polygons of listed zips."""
        from ..sources.boundaries import boundary_polygons

        polys = boundary_polygons(self.tables.boundary_meta_lines, self.tables.boundary_coord_lines)
        return polys.join(self.zips, "zipcode", "left_semi")

    @cached_property
    def zoned_all(self) -> DataFrame:
        """Every clean row (all raw columns and ``price``) with its ``zipcode``.

        The zip comes from the text-cell rule, or from the boundary polygons
        when the study uses the polygon rule.
        """
        if self.zone_rule == "polygon":
            from ..operators.polygons import assign_polygon_zone

            return assign_polygon_zone(self.clean_raw, self.listed_polygons)
        return zones.assign_zone(self.clean_raw, self.cells)

    @cached_property
    def zoned(self) -> DataFrame:
        """Clean rows that get a zone."""
        return self.zoned_all.where(F.col("zipcode").isNotNull())

    @cached_property
    def attached(self) -> DataFrame:
        """Zoned clean rows paired with every taxonomy line of their product."""
        return pricing.attach_bundle(self.zoned, self.taxonomy)

    @cached_property
    def priced(self) -> DataFrame:
        """Attached rows with price, bundle and unit all present."""
        return pricing.priced_rows(self.attached)

    @cached_property
    def unit_means(self) -> DataFrame:
        """Mean price per (bundle, unit)."""
        return pricing.unit_means(self.priced)

    @cached_property
    def indexed(self) -> DataFrame:
        """Indexed rows: priced rows with ``mean_price`` and ``price_index``."""
        return pricing.index_prices(self.priced, self.unit_means)

    # ------------------------------------------------------------ aggregate-first
    def zone_unit_sums(self, extra_keys: list[str] | None = None) -> DataFrame:
        """Row count and price sum per (extra keys, zip, bundle, unit)."""
        zoned = self.zoned
        if extra_keys:
            zoned = zoned.select("*", *[c for c in self._extra_columns(extra_keys)])
        return pricing.zone_bundle_unit_sums(zoned, self.taxonomy, extra_keys)

    @staticmethod
    def _extra_columns(extra_keys: list[str]):
        from ..functions.text import utc_month

        known = {"month": utc_month("observed_at").alias("month")}
        return [known[k] for k in extra_keys if k in known]

    def zone_level(self, extra_keys: list[str] | None = None) -> DataFrame:
        """Price level per (extra keys, zip, bundle): ``n_rows`` and ``food_metric``."""
        return pricing.zone_level_from_sums(self.zone_unit_sums(extra_keys), extra_keys)

    # ------------------------------------------------------------ income
    @cached_property
    def qualifying_income(self) -> DataFrame:
        """Income rows of the study state whose zip is listed."""
        return income.qualifying_income(self.tables.income, self.zips, self.state)

    @cached_property
    def weighted_income(self) -> DataFrame:
        """Per listed zip with income rows: ``n_rows`` and ``weighted_agi``."""
        return income.weighted_income(self.qualifying_income)

    @cached_property
    def income_per_return(self) -> DataFrame:
        return income.income_per_return(self.qualifying_income)

    # ------------------------------------------------------------ panel
    def panel_of(self, level: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
        """Join a zone price level with the zips' weighted income."""
        extra = extra_keys or []
        w = self.weighted_income.select("zipcode", "weighted_agi")
        return level.join(w, "zipcode", "inner").select(
            *extra, "zipcode", "bundle", "weighted_agi", "food_metric"
        )

    @cached_property
    def panel(self) -> DataFrame:
        """One row per (zip, bundle): ``weighted_agi`` and ``food_metric``."""
        return self.panel_of(self.zone_level())
