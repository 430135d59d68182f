"""Stay-length prediction from what is known at admission.

The model is a table of median lengths per group of admission features. Stays
are first counted per year, features and length; these counts, bounded by the
features' domains and not by the number of stays, serve every later step. The
median minimises the mean absolute error within a group. Feature sets are
compared over several past years, each predicted from the years before it, and
one replaces the overall median only where its gain is clear. Groups unseen in
training fall back to coarser groups and finally to the overall median.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import band
from carelake.operators.relational import union_all
from carelake.session import shared_dir

AGE_BOUNDS = [18, 30, 50, 65, 80]
AGE_LABELS = ["0-17", "18-29", "30-49", "50-64", "65-79", "80+"]

CANDIDATE_FEATURES: list[tuple[str, ...]] = [
    (),
    ("categorie",),
    ("categorie", "tranche_age"),
    ("categorie", "tranche_age", "sexe"),
    ("categorie", "tranche_age", "sexe", "mois"),
]


def admission_features(stays: DataFrame, dim_patient: DataFrame,
                       dim_diagnostic: DataFrame) -> DataFrame:
    """Stays with the features known at admission (NULL allowed)."""
    pat = dim_patient.select("id_patient", "sexe", "age")
    diag = dim_diagnostic.select("code_diag", "categorie")
    return (stays.select("id_patient", "code_diag", "date_entree", "mois", "duree_sejour_jours")
            .join(pat, "id_patient", "left").join(diag, "code_diag", "left")
            .withColumn("tranche_age", band("age", AGE_BOUNDS, AGE_LABELS)))


def group_medians(counts: DataFrame, features: Sequence[str], name: str = "prediction") -> DataFrame:
    """Exact (lower) median length per feature group, NULL being a group, from
    the number of stays ``n`` per features and length."""
    keys = list(features)
    hist = counts.groupBy(*keys, "duree_sejour_jours").agg(F.sum("n").alias("_c"))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = w.orderBy("duree_sejour_jours").rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    cum = (hist.withColumn("_cum", F.sum("_c").over(running))
           .withColumn("_n", F.sum("_c").over(w)))
    return (cum.where(F.col("_cum") * 2 >= F.col("_n"))
            .groupBy(*keys).agg(F.min("duree_sejour_jours").cast("double").alias(name)))


def _predict(df: DataFrame, medians: dict, features: Sequence[str]) -> DataFrame:
    """Prediction from the finest matching group, falling back level by level.

    ``medians`` maps each prefix of ``features`` (as a tuple) to its table of
    group medians, as built by ``_median_tables``.
    """
    out = df
    cols = []
    for i in range(len(features), -1, -1):
        keys = tuple(features[:i])
        med = medians[keys].withColumnRenamed("prediction", f"_p{i}")
        if keys:
            cond = None
            for k in keys:
                c = F.col(k).eqNullSafe(F.col(f"_m_{k}"))
                cond = c if cond is None else cond & c
            med = med.select(*[F.col(k).alias(f"_m_{k}") for k in keys], f"_p{i}")
            out = out.join(med, cond, "left").drop(*[f"_m_{k}" for k in keys])
        else:
            overall = med.first()
            out = out.withColumn(f"_p{i}", F.lit(overall[f"_p{i}"] if overall else 2.0))
        cols.append(f"_p{i}")
    return out.withColumn("duree_predite", F.greatest(F.coalesce(*[F.col(c) for c in cols]),
                                                      F.lit(2.0))).drop(*cols)


def _median_tables(counts: DataFrame, features: Sequence[str]) -> dict:
    """Group medians of every prefix of a feature set."""
    return {tuple(features[:i]): group_medians(counts, features[:i]) for i in range(len(features) + 1)}


def _gains(counts: DataFrame, years: int) -> DataFrame:
    """Per feature set, the stays of the last ``years`` training years
    and the sum and sum of squares of what each gains over the overall median,
    in days of absolute error."""
    out = []
    for back in range(1, years + 1):
        fit, held_out = counts.where(F.col("annees_avant") > back), counts.where(F.col("annees_avant") == back)
        for features in CANDIDATE_FEATURES[1:]:
            medians = _median_tables(fit, features)
            plain = _predict(held_out, medians, ()).withColumnRenamed("duree_predite", "_plain")
            length = F.col("duree_sejour_jours")
            gain = F.abs(F.col("_plain") - length) - F.abs(F.col("duree_predite") - length)
            out.append(_predict(plain, medians, features).select(
                F.lit(len(features)).alias("features"), "n", (gain * F.col("n")).alias("gain"),
                (gain * gain * F.col("n")).alias("squares")))
    return union_all(out).groupBy("features").agg(*[F.sum(c).alias(c) for c in ("n", "gain", "squares")])


def choose_features(counts: DataFrame, years: int = 3, errors: float = 3.0) -> tuple[str, ...]:
    """The feature set with the largest mean gain over the overall median among
    those whose gain exceeds ``errors`` standard errors; none if there is none."""
    best, features = 0.0, ()
    for row in _gains(counts, years).orderBy("features").collect():  # one row per feature set
        if not row["n"]:
            continue
        mean = row["gain"] / row["n"]
        spread = max(row["squares"] / row["n"] - mean ** 2, 0.0)
        if mean > best and mean > errors * (spread / row["n"]) ** 0.5:
            best, features = mean, next(f for f in CANDIDATE_FEATURES if len(f) == row["features"])
    return features


def _mae(df: DataFrame) -> float | None:
    v = df.agg(F.avg(F.abs(F.col("duree_predite") - F.col("duree_sejour_jours")))).first()[0]
    return None if v is None else float(v)


def stored_model(medians: dict, features: Sequence[str]) -> DataFrame:
    """One row per group of every level, from the overall median (``niveau`` 0)
    to the finest groups, with the feature list."""
    return union_all([table.withColumnRenamed("prediction", "duree_predite").withColumn("niveau", F.lit(len(keys)))
                      for keys, table in sorted(medians.items(), key=lambda level: -len(level[0]))]).withColumn(
        "features", F.lit(json.dumps(list(features))))


def predict_stay_length(stays: DataFrame, dim_patient: DataFrame, dim_diagnostic: DataFrame,
                        cutoff: dt.date = dt.date(2024, 1, 1), model_path: str | None = None,
                        report: dict | None = None) -> DataFrame:
    """Predicted length of every stay admitted on or after ``cutoff``.

    Stays admitted before it train the model. When ``model_path`` is given,
    the learnt medians are stored there with the feature list; ``report``
    receives the test error next to the error of the overall median.
    """
    shared_dir(stays.sparkSession)
    # The features are read by every step below; checkpointing them to the
    # shared folder cuts the lineage back to the raw visits once.
    data = admission_features(stays, dim_patient, dim_diagnostic).checkpoint(eager=True)
    test = data.where(F.col("date_entree") >= F.lit(cutoff))
    before = F.ceil(F.months_between(F.lit(cutoff), "date_entree") / 12).cast("int")
    counts = (data.where(F.col("date_entree") < F.lit(cutoff))
              .groupBy(before.alias("annees_avant"), *CANDIDATE_FEATURES[-1], "duree_sejour_jours")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    best = choose_features(counts)
    medians = _median_tables(counts, best)
    predicted = _predict(test, medians, best)
    if model_path is not None:
        stored_model(medians, best).write.mode("overwrite").parquet(model_path)
    if report is not None:
        report["features"] = list(best)
        report["test_mae"] = _mae(predicted)
        report["baseline_mae"] = _mae(_predict(test, medians, ()))
    return predicted.select("id_patient", "date_entree",
                            F.col("duree_sejour_jours").alias("duree_reelle"), "duree_predite")
