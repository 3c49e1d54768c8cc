"""The dollar stream ends with the same rows however deals and rates interleave, stops included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from propflow import schemas
from propflow.streaming.usd import read_deals_in_usd, stream_deals_in_usd

NOW = dt.datetime(2024, 5, 1)


def deal(number, currency, day, price):
    values = dict.fromkeys(schemas.DEAL_COLUMNS) | {"transaction_id": number, "currency_code": currency, "transaction_date": day,
                                                    "sale_price_local": price}
    return (*values.values(), "deals.csv", 2, NOW)


def fetch(day, hour, **rates):
    return "USD", day, rates, NOW + dt.timedelta(hours=hour), "rates.jsonl"


DEALS = [[deal("1", " aed", "2024-01-05", "367"), deal("1", " aed", "2024-01-05", "367"), deal("2", "EGP", "2024-01-01", "90")],
         [deal("3", "AED", "2024/03/01", "400"), deal("4", "AED", "2023-12-31", "5"), deal("5", "AED", None, "5"), deal("6", "AED", "2024-01-05", "-5")]]
RATES = [[fetch("2024-01-01", 1, AED=3.0, EGP=0.0)], [fetch("2024-01-04", 2, AED=3.5), fetch("2024-01-04", 3, AED=3.67)],
         [fetch("2024-02-01", 4, AED=4.0, EGP=45.0)]]
EXPECTED = sorted([(1, "AED", "2024-01-05", 367.0, "2024-01-04", 100.0)] * 2 + [
    (2, "EGP", "2024-01-01", 90.0, "None", None), (3, "AED", "2024-03-01", 400.0, "2024-02-01", 100.0),
    (4, "AED", "2023-12-31", 5.0, "None", None)])


def land(spark, folder, rows, schema, number):
    """Add one landed file, written elsewhere first so that the stream never sees a part of it."""
    draft = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(draft)
    part = next(n for n in os.listdir(draft) if n.endswith(".parquet") and not n.startswith("."))
    os.utime(f"{draft}/{part}", (1_700_000_000 + number, 1_700_000_000 + number))
    os.rename(f"{draft}/{part}", f"{folder}/{number:03d}.parquet")


@pytest.mark.parametrize("order", ["ddrrr", "rrrdd", "rdrdr"])
def test_any_order_gives_the_same_rows(spark, order):
    base = tempfile.mkdtemp(prefix="run-")
    for name in ("deals", "rates"):
        os.mkdir(f"{base}/{name}")
    waiting = {"d": list(DEALS), "r": list(RATES)}
    for number, kind in enumerate(order):  # the query stops and starts again between deliveries
        folder, schema = ("deals", schemas.DEAL_FEED) if kind == "d" else ("rates", schemas.RATE_FEED)
        land(spark, f"{base}/{folder}", waiting[kind].pop(0), schema, number)
        stream_deals_in_usd(spark, f"{base}/deals", f"{base}/rates", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    found = [(r[0], r[1], str(r[2]), r[3], str(r[4]), r[5]) for r in read_deals_in_usd(spark, f"{base}/out").collect()]
    assert sorted(found, key=str) == sorted(EXPECTED, key=str)


def test_a_batch_cut_short_is_neither_lost_nor_repeated(spark, monkeypatch):
    from propflow.sources.tables import _FS

    base = tempfile.mkdtemp(prefix="run-")
    for name, files, schema in (("deals", DEALS, schemas.DEAL_FEED), ("rates", RATES, schemas.RATE_FEED)):
        os.mkdir(f"{base}/{name}")
        for number, rows in enumerate(files):
            land(spark, f"{base}/{name}", rows, schema, number)
    create = _FS.create_text

    def stops(self, path, text):
        if path.endswith("0001.json"):
            raise OSError("stopped before the batch was complete")
        return create(self, path, text)

    arguments = spark, f"{base}/deals", f"{base}/rates", f"{base}/out", f"{base}/checkpoint"
    monkeypatch.setattr(_FS, "create_text", stops)
    with pytest.raises(Exception):
        stream_deals_in_usd(*arguments).awaitTermination()
    monkeypatch.setattr(_FS, "create_text", create)
    stream_deals_in_usd(*arguments).awaitTermination()
    found = [(r[0], r[1], str(r[2]), r[3], str(r[4]), r[5]) for r in read_deals_in_usd(spark, f"{base}/out").collect()]
    assert sorted(found, key=str) == sorted(EXPECTED, key=str)
