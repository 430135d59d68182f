"""Runnable jobs: each takes a Spark session and the folder of raw sources
and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls. They compose the
layers lazily through ``Warehouse`` and hand the plan to Spark in one piece.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import (analytics, anonymity, erasure, gold, layers, layouts, linkage, model, monitoring, periods,
                            privacy, quality, quarantine, silver)
from carelake.operators.relational import union_all
from carelake.plans.warehouse import Warehouse
from carelake.session import run_dir
from carelake.sources import schemas
from carelake.sources.raw import RawSources, csv_extract_loaders, read_parquet_source
from carelake.sources.sinks import computed_once, path_exists, publish, read_table

log = logging.getLogger(__name__)


def _cleaned(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Cleans one source, stores the table with its lineage columns, and
    returns the stored table without them."""
    target = run_dir(spark, "silver")
    layers.write_silver(lambda source: read_parquet_source(spark, source_dir, source), target,
                        _run_time(), [name])
    return read_table(spark, f"{target}/{name}").drop("ingestion_date", "transformation_timestamp")


def _warehouse(spark: SparkSession, source: str | Warehouse) -> Warehouse:
    """The tables of a report: built from a folder of raw sources, or those of
    a given warehouse, such as a stored one."""
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


def _published(df: DataFrame, name: str) -> DataFrame:
    """Publishes a gold table in its partitions and returns it as stored."""
    path = f"{run_dir(df.sparkSession, 'gold')}/{name}"
    rows = publish(df, path, layers.PARTITIONS.get(name, []))
    log.info("%s: %d rows published", name, rows)
    return read_table(df.sparkSession, path).select(df.columns)


# cleaned layer --------------------------------------------------------------

def clean_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "patient")


def clean_consultations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "consultation")


def clean_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "etablissement_sante")


def clean_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "satisfaction_2019")


def clean_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "deces_2019")


def deaths_for_year(spark: SparkSession, source_dir: str, year: int = 2019,
                    target: str | None = None, files: int = 10) -> DataFrame:
    """Lands the raw death rows of one year, with lineage, as a snapshot of
    about ``files`` evenly sized files; returns the landed source columns."""
    path = target or f"{run_dir(spark, 'deces')}/deces_{year}"
    rows = silver.deaths_for_year(Warehouse(spark, source_dir).raw.deces, year)
    publish(layers.with_ingestion(rows, _run_time()), path, files=files)
    return read_table(spark, path).select(*schemas.DECES.fieldNames())


def prune_death_register_years(spark: SparkSession, source_dir: str,
                               year: int = 2019) -> DataFrame:
    return silver.prune_death_years(Warehouse(spark, source_dir).raw.deces, year)


# star schema ------------------------------------------------------------------

def dim_temps(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_temps


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).dim_patient, "dim_patient")


def dim_diagnostic(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).dim_diagnostic, "dim_diagnostic")


def dim_professionnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).dim_professionnel, "dim_professionnel")


def dim_etablissement(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).dim_etablissement, "dim_etablissement")


def dim_mutuelle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).dim_mutuelle, "dim_mutuelle")


def fait_consultation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).fait_consultation, "fait_consultation")


def stays_from_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).fait_hospitalisation, "fait_hospitalisation")


def stays_from_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).stays_from_admissions, "stays_from_admissions")


def fait_deces(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).fait_deces, "fait_deces")


def fait_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(Warehouse(spark, source_dir).fait_satisfaction, "fait_satisfaction")


# reports ----------------------------------------------------------------------

def count_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.count_visits(_warehouse(spark, source_dir).fait_consultation)


def visits_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.visits_by_year(_warehouse(spark, source_dir).fait_consultation)


def top_diagnoses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.top_diagnoses(w.fait_consultation, w.dim_diagnostic, k)


def visits_by_specialty_share(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.visits_by_specialty_share(w.fait_consultation, w.dim_professionnel, k)


def top_specialties(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.top_specialties(w.fait_consultation, w.dim_professionnel, k)


def monthly_visits_with_names(spark: SparkSession, source_dir: str,
                              year: int = 2019) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.monthly_visits_with_names(w.fait_consultation, w.dim_temps, year)


def monthly_visits(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.monthly_visits(w.fait_consultation, w.dim_temps, year)


def visits_by_calendar_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.visits_by_calendar_year(w.fait_consultation, w.dim_temps)


def stay_stats_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stay_stats_by_year(_warehouse(spark, source_dir).fait_hospitalisation)


def deaths_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.deaths_by_age_band(_warehouse(spark, source_dir).fait_deces)


def satisfaction_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.satisfaction_by_region(w.fait_satisfaction, w.dim_etablissement)


def visits_by_quarter_sex_category(spark: SparkSession, source_dir: str, first_year: int = 2018,
                                   last_year: int = 2020, threshold: int = 100,
                                   k: int = 20) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.visits_by_quarter_sex_category(
        w.fait_consultation, w.dim_temps, w.dim_patient, w.dim_diagnostic, first_year,
        last_year, threshold, k)


def top_quarter_sex_label(spark: SparkSession, source_dir: str, first_year: int = 2018,
                          last_year: int = 2020, threshold: int = 50, k: int = 20) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.top_quarter_sex_label(
        w.fait_consultation, w.dim_temps, w.dim_patient, w.dim_diagnostic, first_year,
        last_year, threshold, k)


def stays_by_category(spark: SparkSession, source_dir: str, threshold: int = 100,
                      k: int = 10) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.stays_by_category(w.fait_hospitalisation, w.dim_diagnostic, threshold, k)


def stay_length_by_diagnosis(spark: SparkSession, source_dir: str, threshold: int = 100,
                             k: int = 20) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.stay_length_by_diagnosis(w.fait_hospitalisation, w.dim_diagnostic,
                                              threshold, k)


def stay_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stay_length_distribution(_warehouse(spark, source_dir).fait_hospitalisation)


def admission_stay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.admission_stay_summary(_warehouse(spark, source_dir).stays_from_admissions)


def admission_stays_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.admission_stays_by_year(_warehouse(spark, source_dir).stays_from_admissions)


def stay_length_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stay_length_bands(_warehouse(spark, source_dir).stays_from_admissions)


def satisfaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.satisfaction_summary(_warehouse(spark, source_dir).fait_satisfaction)


def specialty_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.specialty_share_by_year(w.fait_consultation, w.dim_professionnel,
                                             w.dim_temps)


def deaths_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.deaths_by_month(w.fait_deces, w.dim_temps)


def deaths_by_month_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.deaths_by_month_age_band(w.fait_deces, w.dim_temps)


def satisfaction_by_facility(spark: SparkSession, source_dir: str,
                             threshold: int = 5) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.satisfaction_by_facility(w.fait_satisfaction, w.dim_etablissement,
                                              threshold)


def satisfaction_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.satisfaction_by_department(w.fait_satisfaction, w.dim_etablissement)


def deaths_by_department(spark: SparkSession, source_dir: str, year: int = 2019,
                         level: str = "department") -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.deaths_by_department(w.fait_deces, w.raw.departements, year, level)


def visits_by_sex_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.visits_by_sex_age_band(w.fait_consultation, w.dim_patient)


def visits_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.visits_per_patient(w.fait_consultation, w.dim_patient)


def activity_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.activity_rate(w.dim_patient, w.fait_consultation)


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.headline_kpis(_warehouse(spark, source_dir).fait_consultation)


def top_patient_cities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_patient_cities(_warehouse(spark, source_dir).raw.patient, k)


def enrich_visits_with_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.enrich_visits_with_patient(w.fait_consultation, w.dim_patient)


def monthly_visits_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_visits_pivot(_warehouse(spark, source_dir).fait_consultation)


def visit_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.visit_durations(_warehouse(spark, source_dir).fait_consultation)


def monthly_visit_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_visit_labels(_warehouse(spark, source_dir).fait_consultation)


def diagnosis_chapter_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.diagnosis_chapter_labels(w.fait_consultation, w.dim_diagnostic)


def top_diagnosis_labels(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.top_diagnosis_labels(w.fait_consultation, w.dim_diagnostic, k)


def diagnosis_category_share(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.diagnosis_category_share(w.fait_consultation, w.dim_diagnostic, k)


def facilities_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.facilities_by_region(_warehouse(spark, source_dir).dim_etablissement)


def visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.visit_summary(_warehouse(spark, source_dir).fait_consultation)


def death_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.death_summary(_warehouse(spark, source_dir).fait_deces)


def readmissions_within_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.readmissions_within_30_days(_warehouse(spark, source_dir).fait_hospitalisation)


def visits_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.visits_by_weekday(w.fait_consultation, w.dim_temps)


def practitioner_activity_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return monitoring.practitioner_activity_by_specialty(w.fait_consultation, w.dim_professionnel)


def patient_follow_up_by_first_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.patient_follow_up_by_first_year(_warehouse(spark, source_dir).fait_consultation)


def daily_hospital_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.daily_hospital_census(_warehouse(spark, source_dir).fait_hospitalisation)


def excess_deaths_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _warehouse(spark, source_dir).raw
    return monitoring.excess_deaths_by_region(silver.deaths_typed(raw.deces), raw.departements)


def activity_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the cube for dashboards and returns it as stored."""
    w = _warehouse(spark, source_dir)
    return _published(monitoring.activity_cube(
        w.fait_consultation, w.dim_patient, w.dim_diagnostic, w.dim_professionnel), "activity_cube")


def activity_rates_by_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return monitoring.activity_rates_by_axis(w.fait_consultation, w.fait_hospitalisation, w.dim_patient)


BENCHMARK_REPORTS = (
    count_visits, visits_by_year, top_diagnoses, visits_by_specialty_share, monthly_visits_with_names,
    stay_stats_by_year, deaths_by_age_band, satisfaction_by_region, visits_by_quarter_sex_category,
    stays_by_category)


def refresh_reports(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stores the gold tables, computes the benchmark reports from the stored
    tables alone, stores each under its name and returns their row counts.

    Tables go to ``gold`` and ``reports`` under ``target``, by default a new
    folder. Gold tables already there are kept; reports are replaced.
    """
    target = target or run_dir(spark, "refreshed-reports")
    w = Warehouse(spark, source_dir)
    layers.publish_gold({name: partial(getattr, w, name) for name in w.GOLD_TABLES}, f"{target}/gold")
    stored = layers.stored_warehouse(spark, f"{target}/gold")
    rows = [(report.__name__, publish(report(spark, stored), f"{target}/reports/{report.__name__}"))
            for report in BENCHMARK_REPORTS]
    return spark.createDataFrame(rows, "query string, result_count bigint")


def attach_visits_to_stays(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every visit with the hospital stay it belongs to, if any."""
    w = _warehouse(spark, source_dir)
    return layouts.attach_visits_to_stays(spark, w.fait_consultation, w.fait_hospitalisation,
                                          target or run_dir(spark, "visits-in-stays"))


def cluster_visits_for_any_filter(spark: SparkSession, source_dir: str, files: int = 64,
                                  target: str | None = None) -> DataFrame:
    """Stores the visit fact so that a filter on patient, diagnosis or date
    reads few files; returns what each file holds."""
    return layouts.cluster_visits(spark, _warehouse(spark, source_dir).fait_consultation,
                                  target or f"{run_dir(spark, 'clustered')}/fait_consultation", files)


def distinct_patients_any_period(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Estimated patients of every period of months, from monthly summaries
    stored under ``target``; months that are stored already are not read again."""
    path = target or f"{run_dir(spark, 'periods')}/months"
    visits = _warehouse(spark, source_dir).fait_consultation
    if path_exists(spark, path):
        last = read_table(spark, path).agg(F.max("mois")).first()[0]
        visits = visits.where(F.trunc("date_consultation", "month") > F.lit(last))
    periods.add_months(visits, path)
    return periods.any_period(spark, path)


def diagnoses_occurring_together(spark: SparkSession, source_dir: str, k: int) -> DataFrame:
    return monitoring.diagnoses_occurring_together(_warehouse(spark, source_dir).fait_consultation, k)


# privacy ----------------------------------------------------------------------

def salted_pseudonyms(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    return privacy.salted_pseudonyms(Warehouse(spark, source_dir).raw.patient, salt)


def link_deaths_to_patients(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return privacy.link_deaths_to_patients(w.raw.patient, w.raw.deces, salt)


def release_patient_dimension(spark: SparkSession, source_dir: str, salt: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return _published(privacy.release_patient_dimension(w.dim_patient, w.clean_consultations, salt),
                      "release_patients")


def suppress_small_groups(spark: SparkSession, source_dir: str, salt: str, k: int,
                          target: str | None = None) -> DataFrame:
    """Release rows whose quasi-identifiers are shared by at least k rows; the
    number of withheld rows is stored under ``target/report``."""
    release = release_patient_dimension(spark, source_dir, salt)
    base = target or run_dir(spark, "release")
    withheld = privacy.withheld_rows(release, k)
    spark.createDataFrame([(k, withheld)], "k int, withheld_rows bigint") \
        .write.mode("overwrite").parquet(f"{base}/report")
    return privacy.suppress_small_groups(release, k)


def generalize_until_k_anonymous(spark: SparkSession, source_dir: str, salt: str, k: int) -> DataFrame:
    w = Warehouse(spark, source_dir)
    release = release_patient_dimension(spark, source_dir, salt)
    return privacy.generalize_until_k_anonymous(release, w.raw.departements, k)


def release_patients_in_finest_groups(spark: SparkSession, source_dir: str, salt: str, k: int) -> DataFrame:
    """Stores and returns the release with the narrowest groups of at least k patients."""
    return _published(anonymity.release_in_finest_groups(_warehouse(spark, source_dir).dim_patient, salt, k),
                      "release_finest_groups")


def link_misspelt_people(people: DataFrame, records: DataFrame, salt: str, target: str | None = None) -> DataFrame:
    """Links records to people by coded names. Both are stored under ``target``
    without a clear name, and compared as stored."""
    spark = people.sparkSession
    base = target or run_dir(spark, "coded-names")
    for name, df in (("people", people), ("records", records)):
        publish(linkage.name_codes(df, salt), f"{base}/{name}")
    return linkage.linked(read_table(spark, f"{base}/people"), read_table(spark, f"{base}/records"))


def parse_birth_dates_mixed_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    return privacy.parse_birth_dates(Warehouse(spark, source_dir).raw.patient)


# approximate reports and model ----------------------------------------------------

def approx_distinct_patients_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_patients_by_year(
        Warehouse(spark, source_dir).fait_consultation)


def approx_stay_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_stay_length_quantiles(Warehouse(spark, source_dir).fait_hospitalisation)


def approx_top_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_diagnoses(Warehouse(spark, source_dir).fait_consultation)


def predict_stay_length(spark: SparkSession, source_dir: str,
                        target: str | None = None) -> DataFrame:
    """Predicted length of recent stays; the model (group medians with their
    feature list) is stored under ``target/model`` and the test error next to
    the error of the overall median under ``target/report``."""
    w = Warehouse(spark, source_dir)
    base = target or run_dir(spark, "stay-length-model")
    report: dict = {}
    predicted = model.predict_stay_length(w.fait_hospitalisation, w.dim_patient,
                                          w.dim_diagnostic, model_path=f"{base}/model",
                                          report=report)
    spark.createDataFrame(
        [(",".join(report["features"]), report["test_mae"], report["baseline_mae"])],
        "features string, test_mae double, baseline_mae double",
    ).write.mode("overwrite").parquet(f"{base}/report")
    return predicted


# data quality -------------------------------------------------------------------

def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawSources(spark, source_dir)
    return quality.table_profile({n: raw.table(n) for n in schemas.ALL_SOURCES})


def layer_inventory(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rows and columns of every gold table, stored under ``target/tables`` with
    the totals per kind beside them under ``target/totals``."""
    base = target or run_dir(spark, "inventory")
    publish(quality.layer_inventory(_warehouse(spark, source_dir).gold_tables()), f"{base}/tables", files=1)
    inventory = read_table(spark, f"{base}/tables")
    publish(quality.inventory_totals(inventory), f"{base}/totals", files=1)
    return inventory


def fact_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.fact_coverage({
        "fait_consultation": w.fait_consultation, "fait_hospitalisation": w.fait_hospitalisation,
        "stays_from_admissions": w.stays_from_admissions, "fait_deces": w.fait_deces,
        "fait_satisfaction": w.fait_satisfaction})


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    fc, fh = w.fait_consultation, w.fait_hospitalisation
    return quality.referential_integrity([
        ("fait_consultation", fc, "id_patient", w.dim_patient, "id_patient"),
        ("fait_consultation", fc, "id_prof", w.dim_professionnel, "id_prof"),
        ("fait_consultation", fc, "code_diag", w.dim_diagnostic, "code_diag"),
        ("fait_consultation", fc, "id_temps", w.dim_temps, "id_temps"),
        ("fait_consultation", fc, "id_mutuelle", w.dim_mutuelle, "id_mut"),
        ("fait_hospitalisation", fh, "id_patient", w.dim_patient, "id_patient"),
        ("fait_hospitalisation", fh, "code_diag", w.dim_diagnostic, "code_diag"),
        ("fait_deces", w.fait_deces, "id_temps", w.dim_temps, "id_temps"),
        ("fait_satisfaction", w.fait_satisfaction, "finess", w.dim_etablissement, "finess"),
    ])


def rule_pass_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    return quality.rule_pass_rates(w.fait_consultation, w.dim_patient, w.raw.deces,
                                   w.dim_diagnostic)


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawSources(spark, source_dir)
    return quality.cleaning_report(raw.patient, raw.consultation, raw.etablissement,
                                   raw.satisfaction, raw.deces)


def late_visit_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_visit_arrivals(Warehouse(spark, source_dir).fait_consultation)


def validate_typed_sources(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Reports every column with values that do not fit its declared type.

    A source without misfits is stored with its declared types under
    ``target``; for any other the typed load fails and it is stored as text.
    """
    raw, base = RawSources(spark, source_dir), target or run_dir(spark, "typed")
    for name, declared in quality.DECLARED_TYPES.items():
        try:
            loaded = quality.typed_load(raw.table(name), declared, dataset=name)
        except ValueError as misfit:
            log.warning("%s is stored as text: %s", name, misfit)
            loaded = quality.typed_load(raw.table(name), declared, strict=False)
        publish(loaded, f"{base}/{name}")
    return quality.validate_typed_sources(raw.satisfaction, raw.deces)


# layers on disk ---------------------------------------------------------------

def _loaders(spark: SparkSession, source_dir: str):
    return {n: (lambda n=n: read_parquet_source(spark, source_dir, n)) for n in schemas.ALL_SOURCES}


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def land_bronze_sources(spark: SparkSession, source_dir: str,
                        bronze_dir: str | None = None) -> DataFrame:
    """Lands all sources; fails after trying all of them if any failed."""
    target = bronze_dir or f"{run_dir(spark, 'bronze')}"
    records = layers.land_bronze(spark, _loaders(spark, source_dir), target, _run_time())
    failed = [r[1] for r in records if r[3] != "SUCCESS"]
    if failed:
        raise RuntimeError(f"landing failed for {failed}")
    return layers.run_record_frame(spark, records)


def land_csv_extracts(spark: SparkSession, extracts: str, bronze_dir: str | None = None) -> DataFrame:
    """Lands the CSV extracts of a folder as raw snapshots with lineage, every
    value as it is, and profiles their columns as stored."""
    target = bronze_dir or run_dir(spark, "bronze")
    records = layers.land_bronze(spark, csv_extract_loaders(spark, extracts), target, _run_time())
    failed = [r[1] for r in records if r[3] != "SUCCESS"]
    if failed:
        raise RuntimeError(f"landing failed for {failed}")
    return union_all([quality.value_profile(name, read_table(spark, f"{target}/{name}").select(
        *schemas.schema_of(name).fieldNames())) for name in schemas.FILE_SOURCES])


def quarantine_rejected_rows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stores the raw rows that cleaning rejects, with the reason of each."""
    raw = RawSources(spark, source_dir)
    return quarantine.set_aside({name: raw.table(name) for name in quarantine.KEYS}, target or run_dir(spark, "quarantine"))


def erase_patients(spark: SparkSession, source: str | Warehouse, requested: DataFrame, target: str | None = None) -> DataFrame:
    """Stores the raw and gold tables without the requested patients."""
    w = _warehouse(spark, source)
    tables = {name: w.raw.table(name) for name in ("patient", "consultation", "admissions", "sejour_dates")}
    visits = computed_once(w.fait_consultation, "visits")
    tables |= {"dim_patient": w.dim_patient, "fait_consultation": visits,
               "fait_hospitalisation": gold.build_stays_from_episodes(visits), "stays_from_admissions": w.stays_from_admissions}
    return erasure.erase(spark, tables, requested, target or run_dir(spark, "erased"))


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.load_summary(land_bronze_sources(spark, source_dir))


def rebuild_star_schema_end_to_end(spark: SparkSession, source_dir: str,
                                   target_dir: str | None = None) -> DataFrame:
    target = target_dir or run_dir(spark, "warehouse")
    counts = layers.rebuild_star_schema(spark, source_dir, target)
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def register_gold_catalog(spark: SparkSession, source_dir: str,
                          target_dir: str | None = None) -> DataFrame:
    target = target_dir or run_dir(spark, "warehouse")
    layers.rebuild_star_schema(spark, source_dir, target)
    tables = {n: f"{target}/gold/{n}" for n in layers.GOLD_TABLES}
    rows = layers.register_tables(spark, tables)
    return spark.createDataFrame(rows, "table_name string, partitions bigint, rows bigint")


def write_bucketed_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse(spark, source_dir)
    target = run_dir(spark, "bucketed")
    facts = {"fait_consultation": w.fait_consultation,
             "fait_hospitalisation": w.fait_hospitalisation,
             "fait_deces": w.fait_deces, "fait_satisfaction": w.fait_satisfaction}
    prefix = "b" + target.rsplit("-", 1)[-1] + "_"
    rows = layers.write_bucketed(spark, facts, target, prefix)
    return spark.createDataFrame(rows, "table_name string, bucket_column string, buckets int, "
                                       "rows bigint")


def compact_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'compaction')}/fait_consultation"
    fact = Warehouse(spark, source_dir).fait_consultation
    # Store the fact as many small files first, as successive loads would.
    fact.repartition(16).write.partitionBy("annee", "mois").parquet(path)
    layers.compact(spark, path)
    return read_table(spark, path).select(*gold.FAIT_CONSULTATION_COLUMNS)


def partition_census(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'census')}/fait_consultation"
    publish(Warehouse(spark, source_dir).fait_consultation, path, ["annee", "mois"])
    return layers.partition_files(spark, path)


def mirror_bronze_to_object_store(spark: SparkSession, source_dir: str,
                                  base_uri: str | None = None) -> DataFrame:
    """Adds a snapshot of every raw table under ``base_uri`` and reports the
    rows of the latest one as read back."""
    if base_uri is None:
        local = run_dir(spark, "mirror")
        base_uri = local if "://" in local or local.startswith("file:") else f"file://{local}"
    rows = layers.mirror_sources(spark, _loaders(spark, source_dir), base_uri, _run_time())
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def clean_reference_tables(spark: SparkSession, source_dir: str,
                           silver_dir: str | None = None) -> DataFrame:
    """Trims the lookup and admission tables and stores each under its
    lower-case name; one status row per table."""
    target = silver_dir or run_dir(spark, "silver")
    stamp = _run_time()
    raw = RawSources(spark, source_dir)

    def store(name: str, df: DataFrame) -> int:
        return publish(df.withColumn("transformation_timestamp", F.lit(stamp).cast("timestamp")),
                       f"{target}/{name}")

    records = silver.clean_reference_tables(
        {n: (lambda n=n: raw.table(n)) for n in silver.REFERENCE_TABLES}, store)
    return spark.createDataFrame(records, "table_name string, rows bigint, status string")


# Reference SQL (DuckDB, over the raw tables by name) of the jobs that land,
# rebuild, register or store layers: what they report.

def _counts_sql(rows: list[tuple[str, str]], head: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT {head.format(name=n)}, count(*) AS rows FROM ({sql}) AS t"
                                for n, sql in rows)


LAND_BRONZE_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{'postgres' if n in schemas.DATABASE_TABLES else 'csv'}' AS source, "
    f"'{n}' AS dataset, count(*) AS rows, 'SUCCESS' AS status FROM {n}"
    for n in schemas.ALL_SOURCES)

LOAD_SUMMARY_SQL = f"""
SELECT source, count(*) AS datasets, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       CAST(sum(rows) AS BIGINT) AS rows
FROM ({LAND_BRONZE_SOURCES_SQL}) AS r GROUP BY source ORDER BY source"""

CLEAN_REFERENCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, 'SUCCESS' AS status FROM {n}"
    for n in silver.REFERENCE_TABLES)

MIRROR_BRONZE_TO_OBJECT_STORE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dataset, count(*) AS rows FROM {n}" for n in schemas.ALL_SOURCES)


def _gold_sql(name: str) -> str:
    return {"dim_temps": gold.DIM_TEMPS_SQL, "dim_patient": gold.DIM_PATIENT_SQL,
            "dim_diagnostic": gold.DIM_DIAGNOSTIC_SQL,
            "dim_professionnel": gold.DIM_PROFESSIONNEL_SQL,
            "dim_etablissement": gold.DIM_ETABLISSEMENT_SQL,
            "fait_consultation": gold.FAIT_CONSULTATION_SQL,
            "fait_hospitalisation": gold.STAYS_FROM_EPISODES_SQL,
            "stays_from_admissions": gold.STAYS_FROM_ADMISSIONS_SQL,
            "fait_deces": gold.FAIT_DECES_SQL,
            "fait_satisfaction": gold.FAIT_SATISFACTION_SQL}[name]


REBUILD_STAR_SCHEMA_END_TO_END_SQL = _counts_sql(
    [(n, _gold_sql(n)) for n in layers.GOLD_TABLES + ("stays_from_admissions",)],
    "'{name}' AS table_name")


def _partitions_sql(name: str) -> str:
    parts = layers.PARTITIONS.get(name, [])
    if not parts:
        return "0"
    return f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(parts)} FROM ({_gold_sql(name)}) AS p) AS q)"


REGISTER_GOLD_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {_partitions_sql(n)} AS partitions, "
    f"(SELECT count(*) FROM ({_gold_sql(n)}) AS c) AS rows" for n in layers.GOLD_TABLES)

WRITE_BUCKETED_FACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS bucket_column, {b} AS buckets, count(*) AS rows "
    f"FROM ({_gold_sql(n)}) AS t" for n, c, b in layers.BUCKETS)

COMPACT_FACT_TABLE_SQL = gold.FAIT_CONSULTATION_SQL
