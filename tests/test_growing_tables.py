"""Tables that grow or change run by run: exports, merges, refreshes, stored schemas and late rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import alerts, cleaning, reports, versions
from cardwatch.plans import csv_export, daily_refresh, dimension_merge, layer_jobs, scoring_jobs
from cardwatch.sources.watchlist_files import land_watchlist_files
from cardwatch.sources.watchlist_schema import load_watchlist_files
from cardwatch.streaming import jobs, ledger
from tests import rows
from tests.conftest import data_dir


def same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_csv_keeps_every_value(spark, tmp_path):
    rng, parts = random.Random(6), ['"', "\\", ",", "\n", "\r", "\r\n", " ", "\t", "\0", "é", "#", '""', "\\N", "'", "x"]
    texts = [None, "", " ", "null", "NaN"] + ["".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(400)]
    made = spark.createDataFrame(
        [(i, t, rng.choice(texts), rng.choice([None, 0.1, float("inf"), -0.0, 1e300]), rng.choice([None, True, False]),
          dt.date(2020, 2, 29)) for i, t in enumerate(texts)],
        "n int, a string, b string, x double, c boolean, d date")
    for df in (made, made.select("a", "n"), made.limit(3)):
        csv_export.write_csv(df, f"{tmp_path}/csv")
        assert same_rows(csv_export.read_csv(spark, f"{tmp_path}/csv", df.schema), df)


def test_merges_equal_the_whole_in_any_order(spark, tmp_path):
    rng, day = random.Random(3), dt.timedelta(days=1)
    changes = [rows.customer(f"CUST{rng.randrange(12)}", limit=float(rng.randrange(5)), age=rng.choice([0, 30, 40]),
                             updated=rows.T0 + i * day) for i in range(60)]
    customers = cleaning.clean_customers(rows.customers(spark, changes + changes[:9])).drop("silver_load_timestamp")
    entries = [rows.entry(f"WL{rng.randrange(6)}", "4000", status=rng.choice(["ACTIVE", "CLOSED"])) for _ in range(40)]
    watchlist = cleaning.clean_watchlist(land_watchlist_files(rows.drops(spark, entries)))
    customers.write.parquet(f"{tmp_path}/c")
    watchlist.write.parquet(f"{tmp_path}/w")
    customers, watchlist = spark.read.parquet(f"{tmp_path}/c"), spark.read.parquet(f"{tmp_path}/w")
    minute = F.minute("source_file_modified_time")
    for part in (2, 0, 1, None):
        chosen = [df if part is None else df.where(at % 3 == part) for df, at in
                  ((customers, F.dayofyear("bronze_update_timestamp")), (watchlist, minute))]
        found = dimension_merge.merge_dimensions(spark, *chosen, f"{tmp_path}/merged")
    last = {r.table_name: r for r in found.where("run_number = 4").collect()}
    for name, whole in (("customers_current", versions.customers_current(customers)), ("customer_history", versions.customer_history(customers)),
                        ("watchlist_current", versions.watchlist_current(watchlist)), ("watchlist_history", versions.watchlist_history(watchlist))):
        stored = dimension_merge.read_table(spark, f"{tmp_path}/merged", name)
        assert same_rows(whole, stored)
        assert (last[name].rows_added, last[name].rows_removed, last[name].total_rows) == (0, 0, whole.count())
    assert found.where("rows_removed > 0").count() > 0


def test_refresh_touches_only_days_with_new_rows(spark, tmp_path):
    customers = cleaning.clean_customers(rows.customers(spark, [rows.customer(limit=50.0)]))
    watchlist = cleaning.clean_watchlist(land_watchlist_files(rows.drops(spark, [rows.entry("WL1", "4000000000000001")])))
    tables = {name: f"{tmp_path}/{name}" for name in daily_refresh.INPUTS}

    def add(*days):
        sent = [rows.payload(f"T{d}", seconds=86400 * d, amount=10.0 * d) for d in days]
        txns = cleaning.clean_transactions(rows.messages(spark, sent).select(
            F.col("key").cast("string"), F.col("value").cast("string"), F.lit(None).cast("timestamp").alias("ingestion_timestamp")))
        for name, df in zip(tables, (txns, alerts.high_value_alerts(txns, customers), alerts.watchlist_alerts(txns, watchlist, customers))):
            df.write.mode("append").parquet(tables[name])

    def refresh():
        found = daily_refresh.refresh_daily_summary(spark, tables, f"{tmp_path}/summary")
        assert same_rows(found, reports.daily_summary(*(spark.read.parquet(tables[name]) for name in tables)))
        return {(r.run, r.transaction_date.day) for r in spark.read.parquet(f"{tmp_path}/summary/daily_summary").collect()}

    add(0, 1, 2)
    first = {(1, 1), (1, 2), (1, 3)}
    assert refresh() == first
    assert refresh() == first
    add(1, 8)
    assert refresh() == first | {(2, 2), (2, 9)}
    filed = spark.read.parquet(f"{tmp_path}/summary/transactions")
    plan = daily_refresh.summarise_days([filed] * 3, {dt.date(2026, 3, 2)})._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters: [(day" in plan


def test_later_files_keep_the_stored_schema(spark, tmp_path):
    def load(number, contents):
        files = rows.drops(spark, contents, rows.T0 + dt.timedelta(days=number))
        files.withColumn("file_path", F.concat(F.lit(f"{number}/"), "file_path")).write.mode("append").parquet(f"{tmp_path}/files")
        found = load_watchlist_files(spark, f"{tmp_path}/files", f"{tmp_path}/table", number)
        return {(r.run_number, int(r.source_file_path[-6])): tuple(x and json.loads(x) for x in (r.record, r._rescued_data)) for r in found.collect()}

    first = {(1, 0): ({"id": "a", "n": 1.5, "ok": True, "k": 3}, None), (1, 1): ({"id": "7", "n": 2.0, "ok": None, "k": None}, None)}
    assert load(1, [{"id": "a", "n": 1.5, "ok": True, "k": 3}, {"id": 7, "n": 2}, ""]) == first
    assert load(2, [{"id": [1], "n": "x", "new": None, "k": 10 ** 20}, "{} {}", "{'id': 'a'}", {"ok": None}]) == first | {
        (2, 0): ({"id": None, "n": None, "ok": None, "k": None}, {"id": [1], "n": "x", "new": None, "k": 10 ** 20}),
        (2, 1): (None, None), (2, 2): (None, None), (2, 3): ({"id": None, "n": None, "ok": None, "k": None}, None)}


def deliver(spark, folder, sent, entries, start):
    """Add records and watchlist files to growing inputs."""
    rows.messages(spark, sent, start).write.mode("append").parquet(f"{folder}/card_messages.parquet")
    files = rows.drops(spark, entries).withColumn("file_path", F.concat(F.lit(f"{start}/"), "file_path"))
    files.write.mode("append").parquet(f"{folder}/watchlist_drops.parquet")


@pytest.fixture
def inputs(spark, tmp_path):
    rows.customers(spark, [rows.customer(limit=50.0)]).write.parquet(f"{tmp_path}/in/cardholders.parquet")
    return f"{tmp_path}/in"


def test_late_rows_are_counted_and_backfilled(spark, tmp_path, inputs):
    card, hour = "4000000000000001", 3600
    now = {"effective_from": "2026-03-01T18:00:00Z"}
    deliver(spark, inputs, [rows.payload("T1", seconds=6 * hour)], [rows.entry("WL1", card, **now)], 0)
    jobs.stream_watchlist_alerts(spark, inputs, f"{tmp_path}/run")
    deliver(spark, inputs, [rows.payload("T3", seconds=7 * hour)], [rows.entry("WL2", "1", **now)], 10)
    jobs.stream_watchlist_alerts(spark, inputs, f"{tmp_path}/run")
    # This transaction happened hours before the others, and was delivered twice.
    deliver(spark, inputs, [rows.payload("T2"), rows.payload("T2")], [""], 20)
    late = jobs.watchlist_late_rows(spark, inputs, f"{tmp_path}/run").collect()
    assert sum(r.late_rows for r in late) == 2 and len({r.batch_id for r in late}) == len(late) >= 2
    stored = jobs.stored_watchlist_alerts(spark, jobs.RunPaths(f"{tmp_path}/run"))
    assert sorted(r.transaction_id for r in stored.collect()) == ["T1", "T3"]
    assert [r.transaction_id for r in jobs.backfill_watchlist_alerts(spark, f"{tmp_path}/run").collect()] == ["T2", "T2"]
    assert jobs.backfill_watchlist_alerts(spark, f"{tmp_path}/run").isEmpty()


def test_a_time_bound_frees_join_state(spark, tmp_path, inputs):
    kept = {None: [], "1 day": []}
    for day in range(4):
        at = {"effective_from": f"2026-03-{day * 5 + 1:02}T12:00:00Z"}
        deliver(spark, inputs, [rows.payload(f"T{day}", seconds=day * 5 * 86400)], [rows.entry("WL1", "4000000000000001", **at)], day * 10)
        for bound, states in kept.items():
            run = jobs.new_run(spark, "", f"{tmp_path}/run {bound}")
            jobs.match_watchlist(spark, inputs, run, bound)
            states.append(spark.read.parquet(run.table("watchlist_progress")).orderBy(F.desc("batch_id")).first().state_rows)
    assert kept[None] == [2, 4, 6, 8]
    assert max(kept["1 day"]) <= 4
    assert jobs.stored_watchlist_alerts(spark, jobs.RunPaths(f"{tmp_path}/run 1 day")).count() == 4


def test_the_ledger_records_what_each_run_added(spark, tmp_path, inputs):
    deliver(spark, inputs, [rows.payload("T1"), "no object"], [rows.entry("WL1", "1")], 0)
    ledger.triggered_run(spark, inputs, f"{tmp_path}/run")
    rows.customers(spark, [rows.customer(limit=60.0, updated=rows.T0)]).write.mode("append").parquet(f"{inputs}/cardholders.parquet")
    deliver(spark, inputs, [rows.payload("T2")], [""], 10)
    ledger.triggered_run(spark, inputs, f"{tmp_path}/run")
    found = ledger.triggered_run(spark, inputs, f"{tmp_path}/run").collect()
    added = {(r.run_number, r.table_name): r.rows_added for r in found}
    assert [[added[run, name] for name in ledger.RUN_TABLES] for run in (1, 2, 3)] == [[2, 1, 1, 1, 1, 1], [1, 1, 0, 0, 1, 2], [0] * 6]
    assert [r.total_rows for r in found if r.run_number == 3 and r.table_name == "high_value_alerts"] == [3]


def test_streamed_scores_equal_batch_scores(spark, tmp_path, inputs):
    merchants = rows.merchants(spark, [("MER1", "Shop", "Grocery", "Pune", "IN", "LOW", False)])
    merchants.write.parquet(f"{inputs}/merchants.parquet")
    rng, second = random.Random(7), 0
    for run in range(4):
        part = []
        for _ in range(25):
            second += rng.choice([1, 1, 1, 1, 2, 4, 70, 1500])
            part.append(rows.payload(f"T{second:06}", customer=rng.choice(["CUST1", "CUST1", "CUST2"]), seconds=second,
                                     amount=rng.choice([7.0, 200_000.0]), city=rng.choice(["Delhi", "London"])))
        deliver(spark, inputs, part, [""], run * 100)
        found = jobs.stream_transaction_scores(spark, inputs, f"{tmp_path}/run")
    expected = scoring_jobs.score_transactions(spark, inputs)
    assert found.count() == 100 and same_rows(found, expected.select(*found.columns))
    assert {"VELOCITY_FRAUD", "IMPOSSIBLE_TRAVEL"} <= {r.fraud_reason for r in found.where("amount < 100").collect()}


def test_stored_quality_counts_equal_the_metrics(spark, tmp_path):
    folder = data_dir("sf0.001")
    stored = jobs.stream_quality_metrics(spark, folder, f"{tmp_path}/run")
    assert same_rows(stored, jobs.stream_quality_metrics(spark, folder, f"{tmp_path}/run"))
    for name, metrics in (("transactions", layer_jobs.transaction_quality_metrics), ("watchlist", layer_jobs.watchlist_quality_metrics),
                          ("customers", layer_jobs.customer_quality_metrics)):
        assert same_rows(metrics(spark, folder), stored.where(F.col("table_name") == name).drop("table_name"))
