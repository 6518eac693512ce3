"""Steps that jobs must take: gates, append marks and published layers."""

from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import warehouse
from tripyard.session import work_dir


def test_refused_cast_gate_names_its_losses(spark, sf001):
    lost = {r["column"]: r["lost"] for r in jobs.cast_gate(spark, sf001).collect()}
    flags = jobs.cast_loss_flags(spark, sf001)
    sums = flags.agg(*[F.sum(c).alias(c[5:]) for c in flags.columns if c.startswith("lost_")]).first().asDict()
    assert lost == {c: n for c, n in sums.items() if n}


def test_append_skips_up_to_the_mark_and_a_rerun_adds_nothing(spark, sf001):
    w = jobs.Warehouse(spark, sf001)
    layout = warehouse.Layout(work_dir(spark, "append-test"))
    layout.trip_fact(spark).replace(w.prior_fact, "earlier")
    before = w.prior_fact.count()
    mark, skipped = warehouse.append_fact(spark, w.staged, w.rate_codes, w.payment_types, layout)
    after = layout.trip_fact(spark).rows()
    assert mark == 20210320
    assert after.where("pickup_date_id <= 20210320").count() == before
    assert after.count() - before + skipped == w.fact.count()
    size = after.count()
    warehouse.append_fact(spark, w.staged.where("tpep_pickup_datetime < '2021-05-31'"), w.rate_codes, w.payment_types, layout)
    assert layout.trip_fact(spark).rows().count() == size


def test_layers_leave_out_the_session_views(spark, sf001):
    spark.range(1).createOrReplaceTempView("someone_elses_view")
    try:
        names = {r["name"] for r in jobs.layer_materialize(spark, sf001).collect()}
    finally:
        spark.catalog.dropTempView("someone_elses_view")
    assert "fact_trips" in names and "someone_elses_view" not in names
