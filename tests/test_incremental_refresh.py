"""Refreshing stored marts delivery by delivery."""

import os

import pytest
from pyspark.sql import functions as F

from cardmetrics.operators import deliveries, history
from cardmetrics.plans import publish
from cardmetrics.plans.inputs import Reports
from cardmetrics.sources import reports
from tests.frames import assert_same, to_pandas

TABLES = ("acceptance_report", "chargeback_report", "acceptance_updates", "chargeback_updates")


def copy_tables(spark, source, target, received=None):
    """The four tables; of the updates only deliveries received up to ``received``."""
    for name in TABLES if received is None else TABLES[2:]:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name.endswith("updates") and received is not None:
            rows = rows.where(F.col("received_at") <= F.lit(str(received)).cast("timestamp_ntz"))
        rows.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def rebuilt(spark, data_dir):
    r = Reports(spark, data_dir)
    return Reports(spark, data_dir, deliveries.merge_acceptance_updates(r.acceptance_raw, r.updates("acceptance_updates"))["merged"],
                   deliveries.merge_chargeback_updates(r.chargeback_raw, r.updates("chargeback_updates"))["merged"])


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_marts_follow_each_delivery_and_keep_other_dates(spark, request, tmp_path, which):
    source, data, target = request.getfixturevalue(which), str(tmp_path / "in"), str(tmp_path / "out")
    copy_tables(spark, source, data)
    moments = [x[0] for x in spark.read.parquet(f"{source}/acceptance_updates.parquet").select("received_at").distinct().orderBy("received_at").collect()]
    for received in (moments[len(moments) // 2], moments[-2], moments[-1].replace(year=2030)):
        copy_tables(spark, source, data, received)
        before = files(f"{target}/marts")
        daily = publish.incremental_refresh(spark, data, target)
        full = rebuilt(spark, data)
        assert_same(to_pandas(daily), to_pandas(full.daily))
        for name, mart in (("payment_summary", full.summary), ("country_metrics", full.country)):
            found = spark.read.schema(mart.schema).parquet(f"{target}/marts/{name}").select(*mart.columns)
            assert_same(to_pandas(found), to_pandas(mart))
        after = files(f"{target}/marts")
        if received == moments[-2]:
            assert any(after.get(name) == stamp for name, stamp in before.items() if "transaction_date=" in name)
    again = to_pandas(publish.incremental_refresh(spark, data, target))
    assert files(f"{target}/marts") == after
    assert_same(again, to_pandas(daily))


def test_a_date_that_loses_its_only_payment_is_emptied(spark, tmp_path):
    # All rows are made up for the test.
    row = lambda key, day: (key, "TRUE", "P", "r", f"2019-01-{day}T10:00:00Z", "ACCEPTED", "TRUE", "5.00", "US", "USD", '{"USD":1}')
    at = F.lit("2019-02-01").cast("timestamp_ntz")
    tables = {"acceptance_report": spark.createDataFrame([row("a", "02"), row("b", "03")], reports.ACCEPTANCE_SCHEMA),
              "chargeback_report": spark.createDataFrame([("a", "TRUE", "P", "FALSE")], reports.CHARGEBACK_SCHEMA)}
    moved = spark.createDataFrame([row("a", "04")], reports.ACCEPTANCE_SCHEMA).withColumns({"delivery_id": F.lit(1).cast("long"), "received_at": at})
    notices = tables["chargeback_report"].withColumns({"delivery_id": F.lit(1).cast("long"), "received_at": at}).limit(0)
    for name, rows in (tables | {"acceptance_updates": moved, "chargeback_updates": notices}).items():
        rows.write.parquet(f"{tmp_path}/in/{name}.parquet")
    found = publish.incremental_refresh(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted(str(x.transaction_date) for x in found) == ["2019-01-03", "2019-01-04"]
    assert spark.read.parquet(f"{tmp_path}/out/marts/payment_summary").count() == 2


def test_keys_change_only_when_they_show_other_rows(spark):
    base = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "1"), ("c", "1"), ("d", None)], "external_ref string, v string")
    winners = lambda *rows: spark.createDataFrame(rows, "external_ref string, v string")
    earlier, later = winners(("a", "1"), ("b", "2"), ("c", "1"), ("e", "1"), ("f", "1")), winners(("b", "1"), ("c", "1"), ("d", None), ("e", "2"), ("f", "1"))
    found = history.changed_between(base, earlier, later, ("external_ref", "v"))
    assert sorted(x.external_ref for x in found.collect()) == ["b", "e"]
