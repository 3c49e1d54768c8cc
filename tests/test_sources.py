"""Delimited file reading and the versioned table store."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from propflow import schemas
from propflow.plans.warehouse import Warehouse, delivered_lines, load_delivered_files
from propflow.sources.tables import LoadLog, Store, now_ntz


# The delivered lines below are made up for the tests.
LISTING = "1001,Villa,{},UAE,AED,100,50,2,1,3,2010,Pool|Gym,2024-01-01,Available,1"
DEAL = "7,1001,1,Sale,100,AED,2,2,2024-01-02,French,Cash,UAE"


def deliver(**files: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    for name, content in files.items():
        Path(folder, name.replace("__", ".")).write_bytes(content)
    return folder


def delivery(listings: list[str], agents: str = "", deals: str = DEAL) -> str:
    header = ",".join(schemas.LISTING_COLUMNS)
    return deliver(listings_20240101_000__csv="\r\n".join([header, *listings]).encode("cp1252"),
                   transactions_20240101_000__csv=f"{','.join(schemas.DEAL_COLUMNS)}\n{deals}\n".encode(),
                   agents_20240101_000__txt=f"{'|'.join(schemas.AGENT_COLUMNS)}\n{agents}\n".encode(),
                   rates_202401__jsonl=b'{"base": "USD", "date": "2024-01-01", "rates": {"AED": 3.67, "EGP": null}}\n')


def test_delivered_files_are_staged_and_malformed_lines_kept_apart(spark):
    listings = [LISTING.format("Orl\u00e9ans \u20ac\u2019"), "", LISTING.format(""), LISTING.format("x").rsplit(",", 1)[0],
                LISTING.format(" \u0160al\u00e9 ") + ",x", LISTING.format("x").replace("Villa", '"Villa"')]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    ids, ok = load_delivered_files(spark, delivery(listings, "1|Zo\u00e9|A & B||EG|||2020-01-01|Y|3\r\n\n2|short\r"), wh)
    assert ok and [r.status for r in wh.log.rows(ids).collect()].count("SUCCESS") == 4
    found = {(r.table_name, r.outcome, tuple(r.fields)) for r in delivered_lines(wh).collect()}

    def fields(line: str, separator: str = ",") -> tuple:
        return tuple(f or None for f in line.split(separator))

    assert found == {("stg_listings", "staged", fields(listings[0])), ("stg_listings", "staged", fields(listings[2])),
                     ("stg_listings", "short_row", fields(listings[3])), ("stg_listings", "long_row", fields(listings[4])),
                     ("stg_listings", "staged", fields(listings[5])), ("stg_transactions", "staged", fields(DEAL)),
                     ("stg_agents", "staged", fields("1|Zo\u00e9|A & B||EG|||2020-01-01|Y|3", "|")), ("stg_agents", "short_row", ("2", "short"))}
    staged = wh.table("stg_listings").orderBy("stg_id").collect()
    assert [(r.stg_id, r.line_no) for r in staged] == [(1, 2), (2, 4), (3, 7)]
    assert {r.target_currency: r.rate_to_base for r in wh.table("stg_currency").collect()} == {"AED": 3.67, "EGP": None}


def test_a_field_too_long_fails_only_its_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    ids, ok = load_delivered_files(spark, delivery([LISTING.format("x" * 51)]), wh)
    failed = [r for r in wh.log.rows(ids).collect() if r.status == "FAILED"]
    assert not ok and [r.table_name for r in failed] == ["stg_listings"] and "longer than 50" in failed[0].error_message
    assert wh.table("stg_listings").count() == 0 and wh.table("stg_transactions").count() == 1


def test_store_switches_versions_only_on_commit(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    store.replace("t", spark.range(3))
    path, rows = store.write_version("t", spark.range(10))
    assert rows == 10 and store.read("t").count() == 3
    store.commit("t", path, rows)
    assert store.read("t").count() == 10
    log = LoadLog(store)
    a = log.append("job", "t", now_ntz(), now_ntz(), 10, "SUCCESS")
    b = log.append("job", "t", now_ntz(), None, None, "RUNNING")
    assert b == a + 1
    assert [r.status for r in log.rows([a, b]).collect()] == ["SUCCESS", "RUNNING"]


def test_concurrent_log_appends_get_distinct_ids(spark):
    from concurrent.futures import ThreadPoolExecutor
    log = LoadLog(Store(spark, tempfile.mkdtemp(prefix="run-")))
    with ThreadPoolExecutor(max_workers=8) as pool:
        ids = list(pool.map(lambda i: log.append("job", f"t{i}", now_ntz(), None, None, "RUNNING"),
                            range(24)))
    assert sorted(ids) == list(range(1, 25))
    assert log.read().count() == 24


def test_overlapping_appends_keep_all_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    first, rows = store.write_version("t", spark.range(10, 13))
    store.append("t", spark.range(20, 23))  # commits while the first append is still writing
    store.commit("t", first, rows, append=True)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 10, 11, 12, 20, 21, 22]


def test_a_stop_while_committing_leaves_the_table_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    (tmp_path / "t" / "_commits" / "_draft-stopped").write_text("")
    assert store.read("t").count() == 3
    store.replace("t", spark.range(4))
    assert store.read("t").count() == 4


def test_a_failing_file_system_is_reported(spark, tmp_path):
    (tmp_path / "t").write_text("a file where the table's folder should be")
    with pytest.raises(Exception):
        Store(spark, str(tmp_path)).commit("t", "anywhere", 1)
