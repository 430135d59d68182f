"""Data-quality and audit reports.

Each check is one aggregation pass over the table it inspects; per-column
results are produced by unpivoting that one result row, never by looping
over columns with separate jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import parse_date, percent
from carelake.functions.sqltext import decimal_rounding, iso_sql, mdy_sql
from carelake.operators.relational import union_all
from carelake.plans import gold, silver
from carelake.sources import schemas


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, SQL type, table rows and NULLs."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_n"),
                        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}")
                          for i, c in enumerate(df.columns)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.lit(i + 1).alias("ordinal"),
                         F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.col("_n").alias("table_rows"), F.col(f"_null_{i}").alias("nulls"))
                for i, f in enumerate(df.schema.fields)]
        frames.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return union_all(frames)


def value_profile(dataset: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: its position, the table's rows, the NULL values and
    the distinct other ones, compared as exact text. One pass; every distinct
    value is aggregated before the shuffle."""
    names = F.array(*[F.lit(c) for c in df.columns])
    cells = df.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])).alias("place", "value"))
    values = cells.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("place").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    every = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("place"))
    return every.join(found, "place", "left").select(
        F.lit(dataset).alias("dataset"), F.get(names, F.col("place")).alias("column_name"),
        (F.col("place") + 1).alias("ordinal"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                 for c in ("rows", "nulls", "distinct_values")])


def layer_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of every table with its kind (dimension or fact)."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"),
        F.lit("dimension" if name.startswith("dim_") else "fact").alias("kind"),
        F.col("rows"), F.lit(len(df.columns)).alias("columns"))
        for name, df in tables.items()]
    return union_all(frames)


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """Tables and rows per kind of an inventory."""
    return inventory.groupBy("kind").agg(F.count(F.lit(1)).alias("tables"),
                                         F.sum("rows").alias("rows"))


def load_summary(run_records: DataFrame) -> DataFrame:
    """Datasets tried, successes and rows landed per source of a landing run."""
    return (run_records.groupBy("source")
            .agg(F.count(F.lit(1)).alias("datasets"),
                 F.count_if(F.col("status") == "SUCCESS").alias("successes"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("source"))


def fact_coverage(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and year range of each fact."""
    return union_all([df.agg(F.count(F.lit(1)).alias("rows"), F.min("annee").alias("annee_min"),
                             F.max("annee").alias("annee_max"))
                      .select(F.lit(name).alias("table_name"), "rows", "annee_min", "annee_max")
                      for name, df in facts.items()])


def key_integrity(fact_name: str, fact: DataFrame, column: str, dim: DataFrame,
                  dim_column: str) -> DataFrame:
    """Rows, NULL keys and orphan keys of one foreign key (exact equality).

    The fact is first reduced to one row per key value with its count, so a
    key that holds a large share of the rows costs one row in the join.
    """
    per_key = fact.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(dim_column).alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
    joined = per_key.join(keys, F.col("_k") == F.col("_dk"), "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_dk").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("orphans"),
    ).select(F.lit(fact_name).alias("fact"), F.lit(column).alias("column_name"), "rows",
             "null_keys", "orphans")


def referential_integrity(checks: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    return union_all([key_integrity(*c) for c in checks])


def _rule(name: str, df: DataFrame, checked: Column, passed: Column) -> DataFrame:
    agg = df.agg(F.count_if(checked).alias("checked"), F.count_if(checked & passed).alias("passed"))
    return agg.select(F.lit(name).alias("rule"), "checked", "passed",
                      percent("passed", "checked", 2).alias("pass_rate"))


def rule_pass_rates(fait_consultation: DataFrame, dim_patient: DataFrame, deces: DataFrame,
                    dim_diagnostic: DataFrame, death_year: int = 2019) -> DataFrame:
    births = dim_patient.where(F.col("date_naissance").isNotNull()).select(
        "id_patient", F.col("date_naissance").alias("_birth"))
    visits = fait_consultation.select("id_patient", "date_consultation", "code_diag")
    after_birth = visits.join(births, "id_patient", "inner")
    typed = silver.deaths_typed(deces)
    codes = dim_diagnostic.select(F.col("code_diag").alias("_code")).distinct()
    per_code = visits.groupBy("code_diag").agg(F.count(F.lit(1)).alias("_n"))
    coded = per_code.join(codes, F.col("code_diag") == F.col("_code"), "left")
    valid = coded.agg(F.sum("_n").alias("checked"),
                      F.sum(F.when(F.col("_code").isNotNull(), F.col("_n"))).alias("passed"))
    valid = valid.select(F.lit("valid_diagnosis_code").alias("rule"),
                         F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"),
                         F.coalesce(F.col("passed"), F.lit(0)).cast("bigint").alias("passed"))
    valid = valid.withColumn("pass_rate", percent("passed", "checked", 2))
    return union_all([
        _rule("visit_after_birth", after_birth, F.lit(True),
              F.col("date_consultation") > F.col("_birth")),
        _rule("death_age_0_120", typed,
              (F.col("annee_deces") == death_year) & F.col("date_naissance").isNotNull(),
              F.col("age_deces").between(0, 120)),
        valid,
    ])


def _completeness(df: DataFrame) -> Column:
    cells = sum((F.count(F.col(f"`{c}`")) for c in df.columns), F.lit(0))
    return percent(cells, F.count(F.lit(1)) * F.lit(len(df.columns)), 2)


def cleaning_step(dataset: str, raw: DataFrame, valid: DataFrame, out: DataFrame) -> DataFrame:
    """Rows in, rejected, duplicates removed, rows out and completeness of one
    cleaner, given its raw input, its rows after filters and its output."""
    n_in = raw.agg(F.count(F.lit(1)).alias("rows_in"), F.lit(None).cast("bigint").alias("n_valid"),
                   F.lit(None).cast("bigint").alias("rows_out"),
                   F.lit(None).cast("double").alias("completeness"))
    n_valid = valid.agg(F.lit(None).cast("bigint").alias("rows_in"),
                        F.count(F.lit(1)).alias("n_valid"),
                        F.lit(None).cast("bigint").alias("rows_out"),
                        F.lit(None).cast("double").alias("completeness"))
    n_out = out.agg(F.lit(None).cast("bigint").alias("rows_in"),
                    F.lit(None).cast("bigint").alias("n_valid"),
                    F.count(F.lit(1)).alias("rows_out"), _completeness(out).alias("completeness"))
    # Three one-row counts stacked and folded into one row.
    return (n_in.unionByName(n_valid).unionByName(n_out)
            .agg(F.max("rows_in").alias("rows_in"), F.max("n_valid").alias("n_valid"),
                 F.max("rows_out").alias("rows_out"), F.max("completeness").alias("completeness"))
            .select(F.lit(dataset).alias("dataset"), "rows_in",
                    (F.col("rows_in") - F.col("n_valid")).alias("rejected"),
                    (F.col("n_valid") - F.col("rows_out")).alias("duplicates_removed"),
                    "rows_out", "completeness"))


def cleaning_report(patient: DataFrame, consultation: DataFrame, etablissement: DataFrame,
                    satisfaction: DataFrame, deces: DataFrame) -> DataFrame:
    consult_valid = consultation.where(
        F.year(parse_date("Date", "M/d/yyyy")).between(2013, 2025))
    fac_valid = etablissement.where(F.trim("finess_site").isNotNull()
                                    | F.trim("siret_site").isNotNull())
    sat_valid = silver.satisfaction_typed(satisfaction).where(F.col("score_global").isNotNull())
    deaths = silver.clean_deaths(deces)
    return union_all([
        cleaning_step("patient", patient, patient, silver.clean_patients(patient)),
        cleaning_step("consultation", consultation, consult_valid,
                      silver.clean_consultations(consultation)),
        cleaning_step("etablissement", etablissement, fac_valid,
                      silver.clean_facilities(etablissement)),
        cleaning_step("satisfaction", satisfaction, sat_valid,
                      silver.clean_satisfaction(satisfaction)),
        cleaning_step("deces", deces, deaths, deaths),
    ])


# Declared types of the typed source files: integer counts, decimal(5,2)
# scores and rates written with a point, and ISO calendar dates.
SURVEY_INTEGER_COLUMNS = ["nb_rep_score_all_rea_ajust"] + [
    f"nb_rep_score_{t}_rea_ajust" for t in ("accueil", "PECinf", "PECmed", "chambre", "repas",
                                            "sortie")] + ["nb_reco_brut"]
SURVEY_DECIMAL_COLUMNS = ["score_all_rea_ajust"] + [
    f"score_{t}_rea_ajust" for t in ("accueil", "PECinf", "PECmed", "chambre", "repas",
                                     "sortie")] + ["taux_reco_brut"]
DEATH_DATE_COLUMNS = ["date_naissance", "date_deces"]
DECIMAL_5_2 = r"^[+-]?[0-9]{1,3}(\.[0-9]{1,2})?$"


def _fits(kind: str, c: Column) -> Column:
    t = F.trim(c)
    if kind == "int":
        return t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("int").isNotNull()
    if kind == "decimal":
        return t.rlike(DECIMAL_5_2)
    return parse_date(t, "yyyy-MM-dd").isNotNull()


def type_misfits(dataset: str, df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Columns holding non-NULL values that do not fit their declared type."""
    aggs = []
    for i, (c, kind) in enumerate(declared.items()):
        bad = F.col(c).isNotNull() & ~_fits(kind, F.col(c))
        aggs += [F.count_if(bad).alias(f"_b{i}"), F.min(F.when(bad, F.col(c))).alias(f"_e{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                     F.col(f"_b{i}").alias("bad_values"), F.col(f"_e{i}").alias("example"))
            for i, c in enumerate(declared)]
    return (one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .where(F.col("bad_values") > 0))


#: Declared types of the file sources' typed columns; all others are text.
DECLARED_TYPES = {
    "satisfaction": {**dict.fromkeys(SURVEY_INTEGER_COLUMNS, "int"), **dict.fromkeys(SURVEY_DECIMAL_COLUMNS, "decimal")},
    "deces": dict.fromkeys(DEATH_DATE_COLUMNS, "date"),
}


def validate_typed_sources(satisfaction: DataFrame, deces: DataFrame) -> DataFrame:
    return union_all([type_misfits("satisfaction", satisfaction, DECLARED_TYPES["satisfaction"]),
                      type_misfits("deces", deces, DECLARED_TYPES["deces"])])


def typed_load(df: DataFrame, declared: Mapping[str, str], strict: bool = True,
               dataset: str = "source") -> DataFrame:
    """Strict mode raises when any value misfits its declared type, else casts;
    text mode keeps every column as text."""
    if not strict:
        return df
    misfits = type_misfits(dataset, df, declared).limit(1).collect()
    if misfits:
        m = misfits[0]
        raise ValueError(f"{m['dataset']}.{m['column_name']}: {m['bad_values']} values do not "
                         f"fit, for example {m['example']!r}")
    casts = {"int": "int", "decimal": "decimal(5,2)", "date": "date"}
    return df.select(*[F.trim(F.col(c)).cast(casts[declared[c]]).alias(c) if c in declared
                       else F.col(c) for c in df.columns])


def late_visit_arrivals(fait_consultation: DataFrame, lag_days: int = 365) -> DataFrame:
    """Visits that arrived after visits dated much later, per visit year.

    Visit ids grow with arrival, so a visit is late when a visit dated at
    least ``lag_days`` after it has a smaller id. Visits are first reduced to
    the smallest id per day (map-side); the minimum over the days at least
    ``lag_days`` later is a window over those per-day rows, bounded by the
    number of days in the data, and is broadcast back to the visits.
    """
    per_day = fait_consultation.groupBy("date_consultation").agg(
        F.min("id_consultation").alias("_day_min"))
    day = F.datediff(F.col("date_consultation"), F.lit("1970-01-01").cast("date"))
    later = Window.orderBy(day).rangeBetween(lag_days, Window.unboundedFollowing)
    thresholds = per_day.select("date_consultation",
                                F.min("_day_min").over(later).alias("_later_min"))
    flagged = fait_consultation.select("annee", "date_consultation", "id_consultation").join(
        F.broadcast(thresholds), "date_consultation", "inner")
    late = F.coalesce(F.col("id_consultation") > F.col("_later_min"), F.lit(False))
    agg = flagged.groupBy("annee").agg(F.count(F.lit(1)).alias("nb_consultations"),
                                       F.count_if(late).alias("nb_tardives"))
    return (agg.withColumn("pct_tardives", percent("nb_tardives", "nb_consultations", 2))
            .orderBy("annee"))


# Reference SQL (DuckDB, over the raw tables by name) stating what each audit
# returns.

def _gold_sql() -> dict[str, str]:
    return {"dim_temps": gold.DIM_TEMPS_SQL, "dim_patient": gold.DIM_PATIENT_SQL,
            "dim_diagnostic": gold.DIM_DIAGNOSTIC_SQL,
            "dim_professionnel": gold.DIM_PROFESSIONNEL_SQL,
            "dim_etablissement": gold.DIM_ETABLISSEMENT_SQL,
            "dim_mutuelle": gold.DIM_MUTUELLE_SQL,
            "fait_consultation": gold.FAIT_CONSULTATION_SQL,
            "fait_hospitalisation": gold.STAYS_FROM_EPISODES_SQL,
            "stays_from_admissions": gold.STAYS_FROM_ADMISSIONS_SQL,
            "fait_deces": gold.FAIT_DECES_SQL, "fait_satisfaction": gold.FAIT_SATISFACTION_SQL}


def _table_profile_sql() -> str:
    parts = []
    for table, schema in schemas.ALL_SOURCES.items():
        for i, f in enumerate(schema.fields):
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"{i + 1} AS ordinal, '{f.dataType.simpleString()}' AS data_type, "
                         f"count(*) AS table_rows, count(*) - count(\"{f.name}\") AS nulls "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _table_profile_sql()

_GOLD_COLUMNS = {"dim_temps": 9, "dim_patient": 10, "dim_diagnostic": 3, "dim_professionnel": 5,
                 "dim_etablissement": 12, "fait_consultation": 13, "fait_hospitalisation": 11,
                 "fait_deces": 15, "fait_satisfaction": 16}


def _layer_inventory_sql() -> str:
    g = _gold_sql()
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, '{'dimension' if n.startswith('dim_') else 'fact'}' AS kind, "
        f"count(*) AS rows, {c} AS columns FROM ({g[n]}) AS t"
        for n, c in _GOLD_COLUMNS.items())


LAYER_INVENTORY_SQL = _layer_inventory_sql()


def _fact_coverage_sql() -> str:
    g = _gold_sql()
    names = ["fait_consultation", "fait_hospitalisation", "stays_from_admissions", "fait_deces",
             "fait_satisfaction"]
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, count(*) AS rows, min(annee) AS annee_min, "
        f"max(annee) AS annee_max FROM ({g[n]}) AS t" for n in names)


FACT_COVERAGE_SQL = _fact_coverage_sql()

_INTEGRITY_CHECKS = [
    ("fait_consultation", "id_patient", "dim_patient", "id_patient"),
    ("fait_consultation", "id_prof", "dim_professionnel", "id_prof"),
    ("fait_consultation", "code_diag", "dim_diagnostic", "code_diag"),
    ("fait_consultation", "id_temps", "dim_temps", "id_temps"),
    ("fait_consultation", "id_mutuelle", "dim_mutuelle", "id_mut"),
    ("fait_hospitalisation", "id_patient", "dim_patient", "id_patient"),
    ("fait_hospitalisation", "code_diag", "dim_diagnostic", "code_diag"),
    ("fait_deces", "id_temps", "dim_temps", "id_temps"),
    ("fait_satisfaction", "finess", "dim_etablissement", "finess"),
]


def _referential_integrity_sql() -> str:
    g = _gold_sql()
    return "\nUNION ALL\n".join(
        f"SELECT '{fact}' AS fact, '{col}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE f.{col} IS NULL) AS null_keys, "
        f"count(*) FILTER (WHERE f.{col} IS NOT NULL AND d.k IS NULL) AS orphans "
        f"FROM ({g[fact]}) AS f LEFT JOIN (SELECT DISTINCT {dcol} AS k FROM ({g[dim]}) AS x "
        f"WHERE {dcol} IS NOT NULL) AS d ON f.{col} = d.k"
        for fact, col, dim, dcol in _INTEGRITY_CHECKS)


REFERENTIAL_INTEGRITY_SQL = _referential_integrity_sql()


def _rule_pass_rates_sql() -> str:
    g = _gold_sql()
    return decimal_rounding(f"""
SELECT rule, checked, passed, CASE WHEN checked > 0 THEN round(passed * 100.0 / checked, 2) END
       AS pass_rate
FROM (
  SELECT 1 AS o, 'visit_after_birth' AS rule, count(*) AS checked,
         count(*) FILTER (WHERE f.date_consultation > p.date_naissance) AS passed
  FROM ({g['fait_consultation']}) AS f JOIN ({g['dim_patient']}) AS p ON f.id_patient = p.id_patient
  WHERE p.date_naissance IS NOT NULL
  UNION ALL
  SELECT 2, 'death_age_0_120', count(*),
         count(*) FILTER (WHERE year(d) - year(b) BETWEEN 0 AND 120)
  FROM (SELECT {iso_sql('date_naissance')} AS b, {iso_sql('date_deces')} AS d FROM deces) AS x
  WHERE year(d) = 2019 AND b IS NOT NULL
  UNION ALL
  SELECT 3, 'valid_diagnosis_code', count(*), count(d.code_diag)
  FROM ({g['fait_consultation']}) AS f
  LEFT JOIN (SELECT DISTINCT code_diag FROM ({g['dim_diagnostic']}) AS x) AS d
    ON f.code_diag = d.code_diag
) AS r ORDER BY o""")


RULE_PASS_RATES_SQL = _rule_pass_rates_sql()


def _cleaning_report_sql() -> str:
    s = silver

    def completeness(sql: str, cols: list[str]) -> str:
        cells = " + ".join(f"count({c})" for c in cols)
        return (f"(SELECT CASE WHEN count(*) > 0 THEN round(({cells}) * 100.0 / "
                f"(count(*) * {len(cols)}), 2) END FROM ({sql}) AS o)")

    deaths_cols = ["nom_hash", "prenom_hash", "acte_deces_hash", "sexe", "date_naissance",
                   "date_deces", "age_deces", "code_lieu_naissance", "lieu_naissance",
                   "pays_naissance", "code_lieu_deces", "annee_deces", "mois_deces"]
    rows = [
        ("patient", "SELECT count(*) FROM patient", "SELECT count(*) FROM patient",
         s.CLEAN_PATIENTS_SQL, s.PATIENT_COLUMNS),
        ("consultation", "SELECT count(*) FROM consultation",
         f"SELECT count(*) FROM consultation WHERE year({mdy_sql('Date')}) BETWEEN 2013 AND 2025",
         s.CLEAN_CONSULTATIONS_SQL, s.CONSULTATION_COLUMNS),
        ("etablissement", "SELECT count(*) FROM etablissement",
         "SELECT count(*) FROM etablissement WHERE trim(finess_site, ' ') IS NOT NULL "
         "OR trim(siret_site, ' ') IS NOT NULL", s.CLEAN_FACILITIES_SQL, s.FACILITY_COLUMNS),
        ("satisfaction", "SELECT count(*) FROM satisfaction",
         f"SELECT count(*) FROM ({s.SATISFACTION_TYPED_SQL}) AS t WHERE score_global IS NOT NULL",
         s.CLEAN_SATISFACTION_SQL, s.SATISFACTION_COLUMNS),
        ("deces", "SELECT count(*) FROM deces", f"SELECT count(*) FROM ({s.CLEAN_DEATHS_SQL}) AS t",
         s.CLEAN_DEATHS_SQL, deaths_cols),
    ]
    parts = []
    for name, n_in, n_valid, out, cols in rows:
        parts.append(
            f"SELECT '{name}' AS dataset, ({n_in}) AS rows_in, ({n_in}) - ({n_valid}) AS rejected, "
            f"({n_valid}) - (SELECT count(*) FROM ({out}) AS o) AS duplicates_removed, "
            f"(SELECT count(*) FROM ({out}) AS o) AS rows_out, {completeness(out, cols)} "
            f"AS completeness")
    return decimal_rounding("\nUNION ALL\n".join(parts))


CLEANING_REPORT_SQL = _cleaning_report_sql()


def _validate_typed_sources_sql() -> str:

    def misfit(dataset: str, col: str, fits: str) -> str:
        bad = f"\"{col}\" IS NOT NULL AND NOT coalesce({fits}, false)"
        return (f"SELECT '{dataset}' AS dataset, '{col}' AS column_name, "
                f"count(*) FILTER (WHERE {bad}) AS bad_values, "
                f"min(\"{col}\") FILTER (WHERE {bad}) AS example FROM {dataset}")

    def t(c):
        return f"trim(\"{c}\", ' ')"

    parts = [misfit("satisfaction", c, f"regexp_full_match({t(c)}, '[+-]?[0-9]+') AND "
                                       f"TRY_CAST({t(c)} AS INTEGER) IS NOT NULL")
             for c in SURVEY_INTEGER_COLUMNS]
    parts += [misfit("satisfaction", c, f"regexp_full_match({t(c)}, "
                                        f"'[+-]?[0-9]{{1,3}}(\\.[0-9]{{1,2}})?')")
              for c in SURVEY_DECIMAL_COLUMNS]
    parts += [misfit("deces", c, f"{iso_sql(t(c))} IS NOT NULL") for c in DEATH_DATE_COLUMNS]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") AS m WHERE bad_values > 0"


VALIDATE_TYPED_SOURCES_SQL = _validate_typed_sources_sql()


def _late_visit_arrivals_sql() -> str:
    g = _gold_sql()
    return decimal_rounding(f"""
WITH f AS ({g['fait_consultation']}),
d AS (SELECT date_consultation, min(id_consultation) AS m FROM f GROUP BY date_consultation),
t AS (SELECT d1.date_consultation, min(d2.m) AS later_min FROM d AS d1
      LEFT JOIN d AS d2 ON d2.date_consultation >= d1.date_consultation + INTERVAL 365 DAY
      GROUP BY d1.date_consultation)
SELECT f.annee, count(*) AS nb_consultations,
       count(*) FILTER (WHERE f.id_consultation > t.later_min) AS nb_tardives,
       round(count(*) FILTER (WHERE f.id_consultation > t.later_min) * 100.0 / count(*), 2)
         AS pct_tardives
FROM f JOIN t ON f.date_consultation = t.date_consultation
GROUP BY f.annee ORDER BY f.annee""")


LATE_VISIT_ARRIVALS_SQL = _late_visit_arrivals_sql()
