"""Trip minutes to ten places, half away from zero."""

import datetime as dt
from decimal import Decimal

import pytest

from tripyard.functions.keys import duration_minutes

START = dt.datetime(2021, 4, 17, 10, 0, 0)


@pytest.mark.parametrize("seconds,minutes", [(40, "0.6666666667"), (421, "7.0166666667"), (-40, "-0.6666666667"), (930, "15.5")])
def test_minutes_have_ten_places(spark, seconds, minutes):
    rows = spark.createDataFrame([(START, START + dt.timedelta(seconds=seconds))], "a timestamp_ntz, b timestamp_ntz")
    assert rows.select(duration_minutes("a", "b")).first()[0] == Decimal(minutes)
