"""Persons registered more than once, and raw tables kept from a log of changes."""

import itertools

from carelake.plans import persons
from carelake.sources import changes

IDENTITIES = {"number": ["secu"], "name": ["nom", "jour"]}


def test_records_are_united_over_chains(spark):
    """Made-up records: 1 to 40 form a chain of alternating links."""
    rows = [(0, i, f"n{i // 2}", f"P{(i + 1) // 2}", "1950-01-01") for i in range(1, 41)]
    rows += [(0, 50, " ", "SOLO", None), (0, 51, "", "solo", None), (1, 50, None, " p20 ", "1950-01-01"), (0, 60, "x", None, None),
             (1, 60, " X", None, None)]
    records = spark.createDataFrame(rows, "registre int, id_patient long, secu string, nom string, jour string")
    got = {(r.registre, r.id_patient): (r.id_personne, r.nb_fiches) for r in persons.unite_records(records, IDENTITIES).collect()}
    assert got == {**{(0, i): (1, 41) for i in range(1, 41)}, (1, 50): (1, 41), (0, 50): (50, 1), (0, 51): (51, 1),
                   (0, 60): (60, 2), (1, 60): (60, 2)}
    assert persons.unite_records(records.limit(0), IDENTITIES).count() == 0


def test_changes_in_any_order_give_the_same_table(spark, tmp_path):
    schema = "change long, deleted boolean, id long, town string"
    log = [(1, False, 1, "A"), (2, True, 1, None), (1, False, 2, "B"), (2, False, 2, None), (3, False, 3, "C")]
    for n, order in enumerate([log, log[::-1]]):
        path = str(tmp_path / str(n))
        changes.start(spark.createDataFrame([(2, "old"), (4, "kept")], "id long, town string"), path)
        for batch in itertools.batched([*order, order[0]], 3):
            changes.apply_changes(spark, path, spark.createDataFrame(list(batch), schema), "id")
        assert sorted(map(tuple, changes.current(spark, path).collect())) == [(2, None), (3, "C"), (4, "kept")]
