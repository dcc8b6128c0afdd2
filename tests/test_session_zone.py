"""Results that must not depend on the session or on how they are read."""

import pytest
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_timestamp_lenient
from demandlens.operators.features import price_deciles


def test_hours_skipped_by_summer_time_stay_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2019-03-10 02:30:00",), ("2019-03-10 03:30:00",), ("2019-02-30",), ("12/31/2019",), ("1969-07-20",), (None,)], "d string")
        found = [r.t for r in rows.select(parse_timestamp_lenient("d").cast("string").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2019-03-10 02:30:00", "2019-03-10 03:30:00", None, "2019-12-31 00:00:00", "1969-07-20 00:00:00", None]


@pytest.mark.parametrize("text", ["", " 2019-03-04", "2019-03-04 ", "2019-3-4", "03/04/19", "13/04/2019", "2019-03-04T10:00:00", "2019-03-04 25:00:00",
                                  "2019-03-04 10:00:00+01:00", "2019-03-04\n", "unknown", "N/A", "00/10/2019"])
def test_other_texts_are_no_time(spark, text):
    assert spark.range(1).select(parse_timestamp_lenient(F.lit(text))).first()[0] is None


def test_repeated_price_edges_fail_a_count_too(spark):
    rows = spark.range(20).select(F.lit("2020-01-04").cast("date").alias("date"), F.lit("a").alias("theme_name"), F.lit(1.0).alias("client_unit_price"))
    with pytest.raises(Exception, match="repeated edges"):
        price_deciles(rows).count()
