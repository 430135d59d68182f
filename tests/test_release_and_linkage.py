"""Narrowest groups of at least k, and links between misspelt names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.plans import anonymity, jobs, linkage

ATTRIBUTES = anonymity.ATTRIBUTES


def _key(value):
    return (value is not None, value)


def _cuttable(rows, k):
    """Whether some value of some attribute leaves k rows on both sides."""
    return any(k <= sum(_key(r[a]) <= _key(v) for r in rows) <= len(rows) - k
               for a in ATTRIBUTES for v in {r[a] for r in rows})


@pytest.mark.parametrize("k", [1, 4])
def test_groups_are_the_finest_that_k_allows(spark, k):
    rows = [(i, None if i % 11 == 0 else i * 7 % 40, ("F", "M", None)[i % 3], f"{i * i % 13:05d}") for i in range(90)]
    rows += [(90 + i, 30, "F", "75001") for i in range(30)]
    people = spark.createDataFrame(rows, "id_patient long, age int, sexe string, code_postal string")
    groups = {}
    for r in anonymity.finest_groups(people, k).collect():
        groups.setdefault(r.groupe, []).append(r)
    assert sorted(r.id_patient for g in groups.values() for r in g) == list(range(120))
    ranges = []
    for g in groups.values():
        assert len(g) >= k and not _cuttable(g, k)
        for a in ATTRIBUTES:
            assert {(r[f"{a}_min"], r[f"{a}_max"]) for r in g} == {(min((r[a] for r in g), key=_key), max((r[a] for r in g), key=_key))}
        ranges.append([(_key(g[0][f"{a}_min"]), _key(g[0][f"{a}_max"])) for a in ATTRIBUTES])
    for i, one in enumerate(ranges):
        assert all(any(a[1] < b[0] or b[1] < a[0] for a, b in zip(one, other, strict=True)) for other in ranges[:i])


def test_fewer_than_k_patients_are_not_released(spark):
    people = spark.createDataFrame([(1, 30, "F", "75001")], "id_patient long, age int, sexe string, code_postal string")
    assert anonymity.release_in_finest_groups(people, "s", 2).count() == 0
    assert anonymity.release_in_finest_groups(people.limit(0), "s", 1).count() == 0


def test_misspelt_names_are_linked_and_others_are_not(spark, tmp_path):
    """Made-up people and records."""
    day, other = dt.date(1950, 2, 3), dt.date(1950, 2, 4)
    people = spark.createDataFrame(
        [(1, "Martin ", "Jeanne", day), (2, "ROUX", "Paul", day), (3, "Petit", None, day), (4, "Durand", "Jeanne", day),
         (5, " ", "Paul", day)], "id_patient long, nom string, prenom string, date_naissance date")
    records = spark.createDataFrame(
        [(10, "MRTIN", "JEANNE", day), (11, "RUOX", "PAUL", day), (12, "MARTIN", "JEANNEE", day), (13, "MARTIN", "JEANNE", other),
         (14, "PETIT", None, day), (15, "MARTIN", "JEANNE", None), (16, "MARTIN", "JEANNE", day), (17, " ", "PAUL", day)],
        "id_source long, nom string, prenom string, date_naissance date")
    base = str(tmp_path / "codes")
    links = jobs.link_misspelt_people(people, records, "salt", base)
    assert sorted((r.id_patient, r.id_source) for r in links.collect()) == [(1, 10), (1, 12), (1, 16), (2, 11)]
    assert links.where("id_source = 16").first().similarite == 1
    assert spark.read.parquet(f"{base}/people").columns == ["id_patient", "code", "key_nom", "key_prenom"]
    known = spark.createDataFrame([(1, 10), (2, 11), (3, 14), (1, 12)], "id_patient long, id_source long")
    quality = linkage.link_quality(links, known).first()
    assert (quality.share_found, quality.share_right) == (0.75, 0.75)
    assert linkage.link_quality(links.where(F.lit(False)), known).first().share_right is None
