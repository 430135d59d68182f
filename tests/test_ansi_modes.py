"""Results do not depend on ANSI mode: malformed text becomes NULL through
the try_ functions either way."""

import pytest

from carelake.plans import jobs


@pytest.mark.parametrize("job", [jobs.clean_patients, jobs.clean_satisfaction, jobs.clean_deaths,
                                 jobs.stays_from_admissions, jobs.headline_kpis])
def test_same_result_with_and_without_ansi(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(map(repr, job(spark, odd_dir).collect()))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted(map(repr, job(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
