"""Small staged-trip rows for tests, built from one valid trip by changing one field at a time."""

import datetime as dt
from decimal import Decimal

# A made-up valid trip for the tests: a Friday in rush hour, date key 20160115,
# time keys 510 and 525, 15.5 minutes.
BASE = dict(
    vendor_id=1,
    tpep_pickup_datetime=dt.datetime(2016, 1, 15, 8, 30, 0),
    tpep_dropoff_datetime=dt.datetime(2016, 1, 15, 8, 45, 30),
    passenger_count=1,
    trip_distance=Decimal("2.50"),
    pickup_longitude=Decimal("-73.9850000"),
    pickup_latitude=Decimal("40.7580000"),
    rate_code_id=1,
    store_and_fwd_flag="N",
    dropoff_longitude=Decimal("-73.9680000"),
    dropoff_latitude=Decimal("40.7850000"),
    payment_type=1,
    fare_amount=Decimal("12.00"),
    extra=Decimal("0.50"),
    mta_tax=Decimal("0.50"),
    tip_amount=Decimal("2.00"),
    tolls_amount=Decimal("0.00"),
    improvement_surcharge=Decimal("0.30"),
    total_amount=Decimal("15.30"),
)


def codes(spark):
    rates = spark.createDataFrame([(i, f"r{i}") for i in range(1, 7)], "rate_code_id int, rate_name string")
    pays = spark.createDataFrame([(i, f"p{i}") for i in range(1, 7)], "payment_type_id int, payment_name string")
    vendors = spark.createDataFrame([(1, "v1"), (2, "v2")], "vendor_id int, vendor_name string")
    return rates, pays, vendors
