"""Lazy composition of the three layers from one folder of raw sources.

``Warehouse(spark, source_dir)`` exposes every cleaned table, dimension and
fact as a DataFrame built on demand from the raw sources. Nothing is computed
until a report or a writer runs an action, so Catalyst sees the whole plan
from the raw scans to the report and prunes columns and rows end to end.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import gold, silver
from carelake.sources.raw import RawSources


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, *, first_year: int = 2013,
                 last_year: int = 2025, survey_year: int = 2019, death_year: int = 2019):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawSources(spark, source_dir)
        self.first_year = first_year
        self.last_year = last_year
        self.survey_year = survey_year
        self.death_year = death_year

    # cleaned layer
    @cached_property
    def clean_patients(self) -> DataFrame:
        return silver.clean_patients(self.raw.patient)

    @cached_property
    def clean_consultations(self) -> DataFrame:
        return silver.clean_consultations(self.raw.consultation, self.first_year, self.last_year)

    @cached_property
    def clean_facilities(self) -> DataFrame:
        return silver.clean_facilities(self.raw.etablissement)

    @cached_property
    def clean_satisfaction(self) -> DataFrame:
        return silver.clean_satisfaction(self.raw.satisfaction, self.survey_year)

    @cached_property
    def clean_deaths(self) -> DataFrame:
        return silver.clean_deaths(self.raw.deces, self.death_year)

    # star schema
    @cached_property
    def dim_temps(self) -> DataFrame:
        return gold.build_dim_temps(self.spark, self.first_year, self.last_year)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return gold.build_dim_patient(self.clean_patients)

    @cached_property
    def dim_diagnostic(self) -> DataFrame:
        return gold.build_dim_diagnostic(self.raw.diagnostic)

    @cached_property
    def dim_professionnel(self) -> DataFrame:
        return gold.build_dim_professionnel(self.raw.professionnel_de_sante, self.raw.specialites)

    @cached_property
    def dim_etablissement(self) -> DataFrame:
        return gold.build_dim_etablissement(self.clean_facilities, self.raw.departements)

    @cached_property
    def dim_mutuelle(self) -> DataFrame:
        return gold.build_dim_mutuelle(self.raw.mutuelle)

    @cached_property
    def fait_consultation(self) -> DataFrame:
        return gold.build_fait_consultation(self.clean_consultations)

    @cached_property
    def fait_hospitalisation(self) -> DataFrame:
        return gold.build_stays_from_episodes(self.fait_consultation)

    @cached_property
    def stays_from_admissions(self) -> DataFrame:
        return gold.build_stays_from_admissions(self.raw.admissions, self.raw.sejour_dates)

    @cached_property
    def fait_deces(self) -> DataFrame:
        return gold.build_fait_deces(self.clean_deaths)

    @cached_property
    def fait_satisfaction(self) -> DataFrame:
        return gold.build_fait_satisfaction(self.clean_satisfaction, self.survey_year)

    GOLD_TABLES = ("dim_temps", "dim_patient", "dim_diagnostic", "dim_professionnel",
                   "dim_etablissement", "fait_consultation", "fait_hospitalisation",
                   "fait_deces", "fait_satisfaction")

    def gold_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.GOLD_TABLES}
