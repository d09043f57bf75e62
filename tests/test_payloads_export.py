"""Topic payload round trip and watchlist export laws."""

import json

from pyspark.sql import functions as F

from cardwatch.operators import cleaning, payloads, watchlist_export
from cardwatch.plans import scoring_jobs
from cardwatch.schemas import PAYLOAD_COLUMNS
from cardwatch.sources.messages import land_messages
from tests import rows
from tests.conftest import data_dir


def _normalized(rows_, exact_round: bool):
    out = []
    for r in rows_:
        d = r.asDict()
        if exact_round and d["amount"] is not None:
            d["amount"] = round(d["amount"], 2)
        if exact_round and d["transaction_timestamp"] is not None:
            d["transaction_timestamp"] = d["transaction_timestamp"].replace(microsecond=0)
        out.append(tuple((c, d[c]) for c in PAYLOAD_COLUMNS))
    return sorted(out, key=str)


def test_payload_round_trip(spark):
    scored = scoring_jobs.score_transactions(spark, data_dir("sf0.001")).select(*PAYLOAD_COLUMNS)
    encoded = payloads.encode_payloads(scored)
    sample = json.loads(encoded.first().value)
    assert list(sample) == PAYLOAD_COLUMNS
    records = encoded.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                             F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                             F.lit(0).cast("bigint").alias("offset"),
                             F.current_timestamp().alias("timestamp"))
    back = cleaning.parse_transactions(land_messages(records)).select(*PAYLOAD_COLUMNS)
    assert _normalized(back.collect(), False) == _normalized(scored.collect(), True)


def test_nulls_are_json_null(spark):
    txns = cleaning.clean_transactions(land_messages(rows.messages(spark, [rows.payload("T1", city=None)])))
    value = json.loads(payloads.encode_payloads(txns).first().value)
    assert "city" in value and value["city"] is None


def test_high_water_mark_rules(spark):
    contents = [{"watchlist_id": "WL000000005"}, {"watchlist_id": "wl000000009"}, {"watchlist_id": "Wl000000009"},
                {"watchlist_id": 12}, {"watchlist_id": "WLX1"}, '{"watchlist_id": "WL9999', ""]
    row = watchlist_export.high_water_mark(rows.drops(spark, contents)).first()
    assert (row.high_water_mark, row.latest_watchlist_id, row.files_scanned, row.files_used) == \
        (9, "Wl000000009", 7, 3)
    empty = watchlist_export.high_water_mark(rows.drops(spark, ["junk"])).first()
    assert empty.high_water_mark is None and empty.latest_watchlist_id is None


def test_export_resumes_and_a_second_export_is_empty(spark):
    sheet = spark.createDataFrame(
        [("WL000000001", "4000"), ("wl000000002", "4001"), ("WL000000003", "4002"), ("XX1", "4003")],
        "watchlist_id string, entity_id string")
    for c in ["watch_type", "effective_from", "action", "status", "risk_level", "reason_code",
              "reason_description", "reported_by", "reported_source", "city", "country"]:
        sheet = sheet.withColumn(c, F.lit(None).cast("string"))
    landed = rows.drops(spark, [{"watchlist_id": "WL000000001"}])
    first = watchlist_export.export_new_entries(sheet, landed)
    assert sorted(r.watchlist_id for r in first.collect()) == ["WL000000003", "wl000000002"]
    doc = json.loads(first.where("watchlist_id = 'WL000000003'").first().content)
    assert doc["entity_id"] == "4002" and doc["city"] is None and len(doc) == 13
    landed_after = landed.unionByName(first.select(
        F.concat(F.lit("landing/"), F.col("watchlist_id")).alias("file_path"),
        F.current_timestamp().alias("modified_at"), F.length("content").cast("bigint").alias("size_bytes"),
        "content"))
    assert watchlist_export.export_new_entries(sheet, landed_after).count() == 0
