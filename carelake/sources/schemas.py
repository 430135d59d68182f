"""Declared schemas of the raw sources.

Codes, dates and measures stay text at landing so that leading zeros and
malformed values survive until the cleaning rules decide what they mean.
Column names keep the sources' own mixed case.
"""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, T = StringType(), LongType(), IntegerType(), TimestampType()

PATIENT = _schema(("Id_patient", L), ("Nom", S), ("Prenom", S), ("Sexe", S), ("Age", S),
                  ("Date", S), ("Ville", S), ("Code_postal", S), ("Pays", S), ("Poid", S),
                  ("Taille", S), ("Groupe_sanguin", S), ("Tel", S), ("EMail", S),
                  ("Num_Secu", S))

CONSULTATION = _schema(("Num_consultation", L), ("Id_patient", L), ("Id_mut", I),
                       ("Code_diag", S), ("Id_prof_sante", S), ("Date", S),
                       ("Heure_debut", T), ("Heure_fin", T), ("Motif", S))

DIAGNOSTIC = _schema(("Code_diag", S), ("Diagnostic", S))

PROFESSIONNEL_DE_SANTE = _schema(("Identifiant", S), ("Nom", S), ("Prenom", S),
                                 ("Code_specialite", S))

SPECIALITES = _schema(("Code_specialite", S), ("Specialite", S))

MUTUELLE = _schema(("id_mut", I), ("nom", S), ("type", S))

ADMISSIONS = _schema(("Id", L), ("Num", L), ("Code", S), ("Nom", S), ("Prenom", S),
                     ("Adresse", S), ("Code_diag", S))

SEJOUR_DATES = _schema(("ligne", L), ("date1", S), ("date2", S))

DECES = _schema(("nom", S), ("prenom", S), ("sexe", S), ("date_naissance", S),
                ("code_lieu_naissance", S), ("lieu_naissance", S), ("pays_naissance", S),
                ("date_deces", S), ("code_lieu_deces", S), ("numero_acte_deces", S))

ETABLISSEMENT_COLUMNS = (
    "adresse", "cedex", "code_commune", "code_postal", "commune", "complement_destinataire",
    "complement_point_geographique", "email", "enseigne_commerciale_site",
    "finess_etablissement_juridique", "finess_site", "identifiant_organisation",
    "indice_repetition_voie", "mention_distribution", "numero_voie", "pays",
    "raison_sociale_site", "siren_site", "siret_site", "telecopie", "telephone",
    "telephone_2", "type_voie", "voie")
ETABLISSEMENT = _schema(*[(c, S) for c in ETABLISSEMENT_COLUMNS])

# Survey measures, in file order: the global score block, then one block per
# topic, then the recommendation columns.
SATISFACTION_TOPICS = ("accueil", "PECinf", "PECmed", "chambre", "repas", "sortie")
SATISFACTION_COLUMNS = (
    ("finess", "rs_finess", "finess_geo", "rs_finess_geo", "region", "participation", "depot",
     "nb_rep_score_all_rea_ajust", "score_all_rea_ajust", "classement", "evolution")
    + tuple(c for t in SATISFACTION_TOPICS for c in (f"nb_rep_score_{t}_rea_ajust",
                                                     f"score_{t}_rea_ajust"))
    + ("taux_reco_brut", "nb_reco_brut"))
SATISFACTION = _schema(*[(c, S) for c in SATISFACTION_COLUMNS])

DEPARTEMENTS = _schema(("num_departement", S), ("libelle_departement", S),
                       ("libelle_region", S), ("abv_region", S))

# Where each source comes from: the operational database or a file drop.
DATABASE_TABLES = {
    "patient": PATIENT,
    "consultation": CONSULTATION,
    "diagnostic": DIAGNOSTIC,
    "professionnel_de_sante": PROFESSIONNEL_DE_SANTE,
    "specialites": SPECIALITES,
    "mutuelle": MUTUELLE,
    "admissions": ADMISSIONS,
    "sejour_dates": SEJOUR_DATES,
}
FILE_SOURCES = {
    "deces": DECES,
    "etablissement": ETABLISSEMENT,
    "satisfaction": SATISFACTION,
    "departements": DEPARTEMENTS,
}
ALL_SOURCES = {**DATABASE_TABLES, **FILE_SOURCES}

# Field separators of the CSV extracts.
CSV_SEPARATORS = {"deces": ",", "etablissement": ";", "satisfaction": ";", "departements": ";"}


def schema_of(name: str) -> StructType:
    try:
        return ALL_SOURCES[name]
    except KeyError as exc:
        raise KeyError(f"unknown source {name!r}; known: {sorted(ALL_SOURCES)}") from exc
