"""Every job with reference SQL returns the same rows as that SQL in DuckDB,
on the sf0.01 sample and on the sample of odd rows (nulls, repeats)."""

import pytest

from oracle import assert_same, data_dir, duck

from carelake.plans import analytics, gold, jobs, privacy, quality, silver

# (job, reference SQL, columns left open by the job's definition)
CASES = [
    (jobs.clean_patients, silver.CLEAN_PATIENTS_SQL, ()),
    (jobs.clean_consultations, silver.CLEAN_CONSULTATIONS_SQL, ()),
    (jobs.clean_facilities, silver.CLEAN_FACILITIES_SQL, ()),
    (jobs.clean_satisfaction, silver.CLEAN_SATISFACTION_SQL, ()),
    (jobs.clean_deaths, silver.CLEAN_DEATHS_SQL, ()),
    (jobs.deaths_for_year, silver.DEATHS_FOR_YEAR_SQL, ()),
    (jobs.prune_death_register_years, silver.PRUNE_DEATH_REGISTER_YEARS_SQL, ()),
    (jobs.dim_temps, gold.DIM_TEMPS_SQL, ()),
    (jobs.dim_patient, gold.DIM_PATIENT_SQL, ()),
    (jobs.dim_diagnostic, gold.DIM_DIAGNOSTIC_SQL, ()),
    (jobs.dim_professionnel, gold.DIM_PROFESSIONNEL_SQL, ()),
    (jobs.dim_etablissement, gold.DIM_ETABLISSEMENT_SQL, ()),
    (jobs.dim_mutuelle, gold.DIM_MUTUELLE_SQL, ()),
    (jobs.fait_consultation, gold.FAIT_CONSULTATION_SQL, ()),
    (jobs.stays_from_episodes, gold.STAYS_FROM_EPISODES_SQL, ("id_hospitalisation",)),
    (jobs.stays_from_admissions, gold.STAYS_FROM_ADMISSIONS_SQL, ()),
    (jobs.fait_deces, gold.FAIT_DECES_SQL, ("id_deces",)),
    (jobs.fait_satisfaction, gold.FAIT_SATISFACTION_SQL, ("id_satisfaction",)),
    (jobs.parse_birth_dates_mixed_formats, privacy.PARSE_BIRTH_DATES_MIXED_FORMATS_SQL, ()),
] + [
    (getattr(jobs, name[:-4].lower()), getattr(module, name), ())
    for module in (analytics, quality)
    for name in sorted(dir(module)) if name.endswith("_SQL") and not name.startswith("_")
]

# Jobs that write layers to a fresh folder and report what they stored.
WRITING_CASES = [
    (jobs.land_bronze_sources, jobs.LAND_BRONZE_SOURCES_SQL),
    (jobs.load_summary, jobs.LOAD_SUMMARY_SQL),
    (jobs.clean_reference_tables, jobs.CLEAN_REFERENCE_TABLES_SQL),
    (jobs.mirror_bronze_to_object_store, jobs.MIRROR_BRONZE_TO_OBJECT_STORE_SQL),
    (jobs.rebuild_star_schema_end_to_end, jobs.REBUILD_STAR_SCHEMA_END_TO_END_SQL),
    (jobs.register_gold_catalog, jobs.REGISTER_GOLD_CATALOG_SQL),
    (jobs.write_bucketed_facts, jobs.WRITE_BUCKETED_FACTS_SQL),
    (jobs.compact_fact_table, jobs.COMPACT_FACT_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql,open_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_sample(spark, job, sql, open_cols):
    source = data_dir("sf0.01")
    assert_same(job(spark, source), duck(source), sql, open_cols)


@pytest.mark.parametrize("job,sql,open_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, open_cols):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, open_cols)


@pytest.mark.parametrize("job,sql", WRITING_CASES, ids=[c[0].__name__ for c in WRITING_CASES])
def test_writing_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
