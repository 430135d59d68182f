"""Readers of the raw sources: declared-schema CSV in both encodings, strict
mode, and a round trip of the file extracts through CSV."""

import pytest

from carelake.sources import schemas
from carelake.sources.raw import csv_extract_loaders, read_csv_source, read_parquet_source


def test_latin1_csv_with_declared_schema(spark, tmp_path):
    path = tmp_path / "departements.csv"
    text = ("num_departement;libelle_departement;libelle_region;abv_region\n"
            "01;Ain;Auvergne-Rhône-Alpes;ARA\n2A;Corse-du-Sud;Corse;COR\n")
    path.write_bytes(text.encode("iso-8859-1"))
    df = read_csv_source(spark, str(path), "departements", encoding="ISO-8859-1")
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("01", "Ain", "Auvergne-Rhône-Alpes", "ARA"), ("2A", "Corse-du-Sud", "Corse", "COR")]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 4


def test_strict_mode_rejects_malformed_rows(spark, tmp_path):
    path = tmp_path / "mutuelle.csv"
    path.write_text("id_mut,nom,type\n1,A,B\nx,C,D\n")
    lenient = read_csv_source(spark, str(path), "mutuelle", sep=",")
    assert [r.id_mut for r in lenient.collect()] == [1, None]
    with pytest.raises(Exception):
        read_csv_source(spark, str(path), "mutuelle", sep=",", mode="FAILFAST").collect()


def test_file_extracts_round_trip_through_csv(spark, odd_dir, tmp_path):
    for name in schemas.FILE_SOURCES:
        (read_parquet_source(spark, odd_dir, name).coalesce(1).write
         .option("header", True).option("sep", schemas.CSV_SEPARATORS[name]).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(tmp_path / f"{name}.csv")))
    for name, load in csv_extract_loaders(spark, str(tmp_path)).items():
        got = load()
        want = read_parquet_source(spark, odd_dir, name)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


def test_csv_values_arrive_unchanged(spark, tmp_path):
    values = ['a "quoted" word', "two\nlines", "two\r\nlines", " padded ", "", None, "a;b,c", '"', '""', "back\\slash", "01",
              "null", "\\N", 'ends with "', "\\", 'x\\"y', "\ttab\t", "\n"]
    rows = [(str(i), v, None, v) for i, v in enumerate(values)]

    def cell(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    text = "num_departement;libelle_departement;libelle_region;abv_region\n"
    text += "".join(";".join(map(cell, r)) + "\n" for r in rows)
    (tmp_path / "departements.csv").write_bytes(text.encode())
    found = read_csv_source(spark, str(tmp_path / "departements.csv"), "departements").collect()
    assert [tuple(r) for r in found] == rows
