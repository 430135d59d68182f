"""Stays from visit episodes and from paired admission records."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.operators.episodes import stays_from_visits
from carelake.operators.relational import with_ordinal
from carelake.plans import gold

VISIT_SCHEMA = "id_patient bigint, date_consultation date, code_diag string"


def _stays(spark, rows):
    return stays_from_visits(spark.createDataFrame(rows, VISIT_SCHEMA)).collect()


def d(day, month=1, year=2019):
    return dt.date(year, month, day)


def test_worked_example(spark):
    rows = [(1, d(1), "B"), (1, d(2), "A"), (1, d(2), "B"), (1, d(4), "C")]
    out = _stays(spark, rows)
    assert len(out) == 1
    s = out[0]
    assert (s.date_entree, s.date_sortie, s.duree_sejour_jours, s.nb_consultations, s.code_diag) \
        == (d(1), d(2), 2, 3, "B")


def test_same_day_visits_are_no_stay(spark):
    assert _stays(spark, [(1, d(3), "A")] * 3) == []


def test_year_boundary_and_null_mode(spark):
    out = _stays(spark, [(1, d(31, 12, 2018), "B"), (1, d(1), "A")])
    assert (out[0].annee, out[0].mois, out[0].code_diag) == (2018, 12, "A")
    out = _stays(spark, [(2, d(5), None), (2, d(6), "A")])
    assert out[0].code_diag is None


def test_unknown_patients_form_one_sequence(spark):
    out = _stays(spark, [(None, d(5), "A"), (None, d(6), "A"), (1, d(7), "A")])
    assert [(r.id_patient, r.duree_sejour_jours) for r in out] == [(None, 2)]


def brute_force(rows):
    """Episodes by walking each patient's sorted distinct days in Python."""
    by_patient = {}
    for p, day, code in rows:
        by_patient.setdefault(p, []).append((day, code))
    out = []
    for p, visits in by_patient.items():
        days = sorted({v[0] for v in visits})
        runs, current = [], [days[0]]
        for a in days[1:]:
            if (a - current[-1]).days > 1:
                runs.append(current)
                current = [a]
            else:
                current.append(a)
        runs.append(current)
        for run in runs:
            inside = [c for day, c in visits if run[0] <= day <= run[-1]]
            counts = {}
            for c in inside:
                counts[c] = counts.get(c, 0) + 1
            best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
            length = (run[-1] - run[0]).days + 1
            if length >= 2:
                out.append((p, best[0][0], run[0], run[-1], length, len(inside)))
    return sorted(out, key=repr)


visit = st.tuples(st.sampled_from([None, 1, 2, 3]),
                  st.integers(0, 40).map(lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)),
                  st.sampled_from([None, "A", "B", "C"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(visit, min_size=1, max_size=60))
def test_matches_brute_force_and_never_touch(spark, rows):
    got = sorted(((r.id_patient, r.code_diag, r.date_entree, r.date_sortie,
                   r.duree_sejour_jours, r.nb_consultations) for r in _stays(spark, rows)),
                 key=repr)
    assert got == brute_force(rows)
    by_patient = {}
    for p, _, a, b, _, _ in got:
        by_patient.setdefault(p, []).append((a, b))
    for spans in by_patient.values():
        spans.sort()
        for (a1, b1), (a2, b2) in zip(spans, spans[1:]):
            assert (a2 - b1).days > 1


def test_same_result_under_any_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3, 4]), d(1) + dt.timedelta(days=rng.randint(0, 60)),
             rng.choice(["A", "B", None])) for _ in range(400)]
    df = spark.createDataFrame(rows, VISIT_SCHEMA)
    a = sorted(map(tuple, stays_from_visits(df).collect()), key=repr)
    b = sorted(map(tuple, stays_from_visits(df.repartition(7).sortWithinPartitions("code_diag"))
                   .collect()), key=repr)
    assert a == b


def test_stay_ids_are_distinct(spark):
    rows = [(p, d(1) + dt.timedelta(days=k), "A") for p in range(30) for k in (0, 1, 5, 6)]
    visits = spark.createDataFrame(rows, VISIT_SCHEMA)
    out = gold.build_stays_from_episodes(visits).collect()
    assert len(out) == 60 and len({r.id_hospitalisation for r in out}) == 60


def test_admission_pairs_by_position(spark):
    adm = spark.createDataFrame([(30, 1, "A"), (10, 2, "B"), (20, 3, None)],
                                "Id bigint, Num bigint, Code_diag string")
    dates = spark.createDataFrame([(7, "01/12/2018", "02/12/2018"), (8, "05/05/2019", "05/05/2019"),
                                   (9, "10/10/2019", "01/10/2019")],
                                  "ligne bigint, date1 string, date2 string")
    out = {r.id_patient: r for r in gold.build_stays_from_admissions(adm, dates).collect()}
    assert set(out) == {2, 3}
    assert (out[2].duree_sejour_jours, out[2].annee, out[2].mois) == (1, 2018, 12)
    assert out[3].duree_sejour_jours == 0


def test_admission_pairing_rejects_unequal_counts(spark):
    adm = spark.createDataFrame([(1, 1, "A")], "Id bigint, Num bigint, Code_diag string")
    dates = spark.createDataFrame([], "ligne bigint, date1 string, date2 string")
    with pytest.raises(ValueError):
        gold.build_stays_from_admissions(adm, dates).collect()


def test_ordinal_is_the_global_rank(spark):
    keys = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    out = {r.k: r.ordinal for r in with_ordinal(df, ["k"], buckets=6).collect()}
    assert [out[k] for k in sorted(keys)] == list(range(1, 501))


def test_stays_shuffle_visits_once(spark, capsys):
    """Visits are shuffled once to meet their episode; the other shuffles hold
    days or visits of stays only."""
    visits = spark.createDataFrame([(1, dt.date(2019, 1, 1), "A")], VISIT_SCHEMA)
    stays_from_visits(visits).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 5
