"""Session settings that the jobs rely on."""

from __future__ import annotations

from shelfwise.session import configure


def test_generated_methods_stay_short_enough_to_be_compiled(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(limit)
    assert int(configure(spark).conf.get(limit)) <= 8000  # the JVM only interprets longer ones
