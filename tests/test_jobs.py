"""Jobs without a plain-SQL restatement, checked against brute force, round trips and held-out accuracy."""

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cardmetrics.operators.common import repeat_rows
from cardmetrics.plans import analyst, deliveries, learning, models, publish, streams
from cardmetrics.sources import reports
from tests.frames import assert_same, duck, to_pandas


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.country, r.currency): r for r in analyst.approx_amount_quantiles(spark, data_dir).collect()}
    tx = models.payment_transactions(spark, data_dir).where(F.col("is_accepted") & F.col("amount_usd").isNotNull())
    groups = {}
    for r in tx.select("country", "currency", "amount_usd").collect():
        groups.setdefault((r.country, r.currency), []).append(r.amount_usd)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].accepted_rows == n
        for q, name in ((0.5, "p50_amount_usd"), (0.9, "p90_amount_usd"), (0.99, "p99_amount_usd")):
            v = got[key][name]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (key, name)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n), (key, name)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_keys_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = duck("""SELECT CAST(TRY_CAST(regexp_replace(date_time, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
                    AS DATE) AS d, count(*) AS n, count(DISTINCT external_ref) AS k
                    FROM acceptance_report GROUP BY 1 HAVING d IS NOT NULL""", data_dir)
    want = {r.d.date(): (r.n, r.k) for r in exact.itertuples()}
    got = analyst.approx_daily_distinct_keys(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        n, k = want[r.transaction_date]
        assert r.rows == n
        assert abs(r.approx_distinct_keys - k) <= 0.05 * k


def test_stream_dedupe_keeps_one_input_row_per_key(spark, odd):
    out = streams.stream_dedupe_acceptance(spark, odd)
    raw = reports.read_acceptance(spark, odd)
    keys = raw.where(F.col("external_ref").isNotNull()).select("external_ref").distinct().count()
    assert out.count() == keys == out.select("external_ref").distinct().count()
    assert out.exceptAll(raw).count() == 0
    # Running again resumes from the saved progress and emits nothing new.
    assert streams.stream_dedupe_acceptance(spark, odd).count() == keys


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf001):
    source = tempfile.mkdtemp(prefix="deliveries-")
    target = tempfile.mkdtemp(prefix="ingested-")
    updates = reports.read_acceptance_updates(spark, sf001)
    first = updates.where(F.col("received_at") < F.lit("2019-04-01").cast("timestamp_ntz"))
    second = updates.where(F.col("received_at") >= F.lit("2019-04-01").cast("timestamp_ntz"))
    first.coalesce(1).write.parquet(os.path.join(source, "part1"))
    stream = streams.S.read_stream(spark, source + "/*", reports.ACCEPTANCE_UPDATES_SCHEMA)
    streams.S.ingest_acceptance_deliveries(stream, target)
    second.coalesce(1).write.parquet(os.path.join(source, "part2"))
    streams.S.ingest_acceptance_deliveries(streams.S.read_stream(spark, source + "/*", reports.ACCEPTANCE_UPDATES_SCHEMA),
                                           target)
    ingested = spark.read.parquet(f"{target}/ingested").select(*reports.ACCEPTANCE_UPDATES_SCHEMA.fieldNames())
    assert spark.read.parquet(f"{target}/ingested").select("batch_id").distinct().count() == 2
    quarantined = spark.read.parquet(f"{target}/quarantine")
    full = streams.stream_ingest_acceptance_updates(spark, sf001)
    assert ingested.count() + quarantined.count() == updates.count()
    assert ingested.exceptAll(full).count() == 0 and full.exceptAll(ingested).count() == 0
    shutil.rmtree(source)
    shutil.rmtree(target)


def test_build_and_load_are_repeatable(spark, tiny):
    target = tempfile.mkdtemp(prefix="marts-")
    first = sorted(publish.build_all_models(spark, tiny, target).collect())
    daily = spark.read.parquet(f"{target}/daily_metrics").collect()
    second = sorted(publish.build_all_models(spark, tiny, target).collect())
    assert first == second
    assert sorted(map(tuple, daily)) == sorted(map(tuple, spark.read.parquet(f"{target}/daily_metrics").collect()))
    assert spark.sql("SELECT count(*) AS n FROM payment_transactions").first().n == dict(first)["payment_transactions"]
    raw = tempfile.mkdtemp(prefix="raw-")
    assert sorted(publish.load_raw_reports(spark, tiny, raw).collect()) == sorted(
        publish.load_raw_reports(spark, tiny, raw).collect())
    shutil.rmtree(target)
    shutil.rmtree(raw)


def test_load_rejects_a_changed_header(spark, tiny):
    df = reports.read_acceptance(spark, tiny).withColumnRenamed("rates", "fx")
    with pytest.raises(reports.SchemaMismatch):
        publish.load_raw(spark, {"acceptance_report": df}, tempfile.mkdtemp(prefix="raw-"))


def test_incremental_summary_equals_full_rebuild(spark, odd):
    target = tempfile.mkdtemp(prefix="refresh-")
    refreshed_daily = publish.incremental_refresh(spark, odd, target)
    merged_acc = deliveries.merge_acceptance_updates(spark, odd)
    merged_cb = deliveries.merge_chargeback_updates(spark, odd)
    from cardmetrics.plans.inputs import Reports
    fresh = Reports(spark, odd, acceptance=merged_acc, chargebacks=merged_cb)
    stored_summary = spark.read.parquet(f"{target}/marts/payment_summary")
    assert_same(to_pandas(stored_summary.select(*fresh.summary.columns)), to_pandas(fresh.summary))
    assert_same(to_pandas(refreshed_daily), to_pandas(fresh.daily))
    shutil.rmtree(target)


def test_repeat_rows_crosses_chunks(spark):
    df = spark.createDataFrame([(1, 5000), (2, 1), (3, 4096)], "k int, n long")
    out = repeat_rows(df, F.col("n"), "i")
    counts = {r.k: (r.c, r.lo, r.hi, r.d) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi"),
        F.count_distinct("i").alias("d")).collect()}
    assert counts == {1: (5000, 1, 5000, 5000), 2: (1, 1, 1, 1), 3: (4096, 1, 4096, 4096)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,score", [(learning.decline_propensity_model, "acceptance_probability"),
                                       (learning.chargeback_risk_model, "chargeback_risk")])
def test_models_score_every_row_and_beat_chance_on_held_out_rows(spark, request, which, job, score):
    scored = job(spark, request.getfixturevalue(which))
    data_dir = request.getfixturevalue(which)
    expected = (models.payment_transactions(spark, data_dir).where("is_accepted") if score == "chargeback_risk"
                else models.stage_acceptance(spark, data_dir))
    assert scored.count() == expected.count()
    stats = scored.agg(F.min(score).alias("lo"), F.max(score).alias("hi"), F.first("holdout_auc").alias("auc"),
                       F.count_if(F.col("split") == "test").alias("test")).first()
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert stats.test > 0
    assert stats.auc >= 0.45


def test_top_transactions_bucketed_path_matches_direct_ranking(spark, sf001):
    from cardmetrics.operators import reports as Q
    from cardmetrics.plans.inputs import Reports
    tx = Reports(spark, sf001).transactions
    direct = to_pandas(Q.top_transactions_per_country(tx, 5))
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    try:
        bucketed = to_pandas(Q.top_transactions_per_country(tx, 5))
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert_same(bucketed, direct)


def test_full_build_replaces_dates_left_by_an_earlier_build(spark, tiny):
    from cardmetrics.plans.inputs import Reports
    target = tempfile.mkdtemp(prefix="marts-")
    r = Reports(spark, tiny)
    publish.build_models(spark, r.acceptance_raw, r.chargeback_raw, target)
    fewer = r.acceptance_raw.where(F.col("date_time") < F.lit("2019-02"))
    publish.build_models(spark, fewer, r.chargeback_raw, target)
    dates = spark.read.parquet(f"{target}/daily_metrics").select("transaction_date").distinct().count()
    expected = Reports(spark, tiny, acceptance=fewer, chargebacks=r.chargeback_raw).daily.count()
    assert dates == expected
    shutil.rmtree(target)


def test_key_filters_agree_on_broadcast_and_shuffle_paths(spark):
    from cardmetrics.operators.common import filter_by_keys, flag_keys
    # Made-up rows with NULL keys, repeats and keys absent from the key set.
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5), (None, 6)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("c",), ("z",)], "k string")
    for how in ("left_semi", "left_anti"):
        small = sorted(map(str, filter_by_keys(rows, keys, "k", how, key_count=3).collect()))
        large = sorted(map(str, filter_by_keys(rows, keys, "k", how, key_count=None).collect()))
        assert small == large
    flagged_small = sorted(map(str, flag_keys(rows, keys, "k", "hit", key_count=3).collect()))
    flagged_large = sorted(map(str, flag_keys(rows, keys, "k", "hit").collect()))
    assert flagged_small == flagged_large
    assert sorted(r.v for r in flag_keys(rows, keys, "k", "hit").collect() if r.hit) == [1, 2, 5]


def test_refresh_rewrites_only_affected_date_partitions(spark, tiny):
    from cardmetrics.operators import marts, publishing
    from cardmetrics.plans.inputs import Reports
    target = tempfile.mkdtemp(prefix="refresh-")
    r = Reports(spark, tiny)
    stored = r.partials.cache()
    publishing.publish_marts(stored, target)

    def files(name):
        root = os.path.join(target, name)
        return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("transaction_date=")}

    before = {name: files(name) for name in publishing.DATED_MARTS}
    dates = spark.createDataFrame([("2019-01-05",), ("2019-03-10",)], "d string").selectExpr(
        "cast(d as date) as transaction_date")
    recomputed = marts.summary_partials(r.weighted).join(dates, "transaction_date", "left_semi")
    publishing.refresh_dated_marts(spark, stored, recomputed, dates, target)
    for name in publishing.DATED_MARTS:
        after = files(name)
        assert set(after) == set(before[name])
        changed = {d for d in after if after[d] != before[name][d]}
        assert changed == {"transaction_date=2019-01-05", "transaction_date=2019-03-10"}
    stored.unpersist()
    shutil.rmtree(target)
