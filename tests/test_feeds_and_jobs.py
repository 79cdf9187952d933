"""Vendor CSV parsing against a direct implementation of the rules; restarts and reruns of jobs."""

import datetime as dt
import glob
import re
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marketpanel.operators.clean import bronze_prices
from marketpanel.plans import incremental, layers
from marketpanel.schemas import BAR_COLUMNS, VENDOR_FILES
from marketpanel.sources.feeds import read_source
from marketpanel.sources.responses import ingest_prices
from marketpanel.sources.tables import TableStore
from marketpanel.streaming.jobs import month_parts
from marketpanel.streaming import jobs as streams

REQUIRED = {"date": "date", "open": "open", "high": "high", "low": "low", "close": "close",
            "adj_close": "adj close", "volume": "volume"}


def parse_directly(content):
    """The CSV rules written out plainly: (reason, bad_lines, rows)."""
    text = content[1:] if content.startswith("﻿") else content
    lines = [x for x in re.split(r"\r?\n", text) if x.strip()] or [""]
    header = [h.strip().lower() for h in lines[0].split(",")]
    pos = {c: header.index(n) if n in header else None for c, n in REQUIRED.items()}
    if any(p is None for p in pos.values()):
        return "missing_column", 0, []
    rows, bad = [], 0
    for line in lines[1:]:
        if line.strip() == "":
            continue
        cells = [c.strip() for c in line.split(",")]
        vals, line_bad = {}, False
        for c, i in pos.items():
            raw = cells[i] if i < len(cells) else None
            if raw is None or raw == "" or raw.lower() in ("null", "nan"):
                vals[c] = None
            elif c == "date":
                try:
                    assert re.match(r"^\d{4}-\d{2}-\d{2}", raw)
                    vals[c] = dt.date.fromisoformat(raw[:10])
                except (AssertionError, ValueError):
                    line_bad = True
            else:
                if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", raw):
                    vals[c] = float(raw)
                else:
                    line_bad = True
        bad += line_bad
        if vals.get("volume") is not None:
            vals["volume"] = int(round(vals["volume"]))
        rows.append(tuple(vals.get(c) for c in ["date", "open", "high", "low", "close", "adj_close", "volume"]))
    if bad:
        return "unparsable_value", bad, []
    return None, 0, rows


# Made-up vendor files for the test, each exercising one rule of the format.
FILES = [
    "\n \nDate,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,1,1.5,1.5,13.5\n",
    "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,12.5d,2,1,1.5,1.5,10\n",
    "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,0x1p3,2,1,1.5,1.5,10\n",
    "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1,2,1,1.5,1.5,Infinity\n",
    "﻿Date,Open,High,Low,Close,Adj Close,Volume,Dividends\r\n2024-01-02,1,2,0.5,1.5,1.4,100,0.0\r\n"
    "2024-01-02,1,2,0.5,1.5,1.4,100,0.0\r\n\r\n",
    " date , close,high,low,open,volume ,ADJ CLOSE\n2024-10-25 00:00:00+08:00,5,6,4,5.5,12.5,5\n"
    "2024-10-28 00:00:00-05:00,null,6,4,NaN,13.5,\n",
    "Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,0.5,1.5,100\n",
    "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,#N/A,2,0.5,1.5,1.4,100\n2024-01-03,1,2,-,1.5,1.4,100\n"
    "2024-01-04,1,2,0.5,1.5,1.4,100\n",
    "Date,Open,High,Low,Close,Adj Close,Volume,Stock Splits\n2024-01-02,1,2,0.5,1.5,1.4,100,x\n",
    "Date,Open,High,Low,Close,Adj Close,Volume\n",
    "Date,Open,High,Low,Close,Adj Close,Volume\nnot-a-date,1,2,0.5,1.5,1.4,100\n",
]


def files_frame(spark, contents):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 1, "AAA", ts, c) for i, c in enumerate(contents)], VENDOR_FILES)


def landed_part(spark, source, responses):
    """A folder with some of the delivered responses and the universe."""
    folder = tempfile.mkdtemp(prefix="landing-")
    responses.write.parquet(f"{folder}/price_responses.parquet")
    read_source(spark, source, "universe").write.parquet(f"{folder}/universe.parquet")
    return folder


def same_rows(got, want):
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def raw_rows(spark, folder, keep=()):
    return ingest_prices(read_source(spark, folder, "price_responses"), read_source(spark, folder, "universe"), keep=keep)


def test_incremental_jobs_take_late_responses_once(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="incremental-"))
    everything = read_source(spark, small_dir, "price_responses")
    early = landed_part(spark, small_dir, everything.where("response_id % 5 <> 0"))
    for step in (incremental.ingest_pending, incremental.merge_pending):
        assert step(spark, early, store, loads_per_run=3)
        while step(spark, early, store, loads_per_run=20):
            pass
        # Responses of loads that were taken before land only now.
        assert step(spark, small_dir, store)
        assert not step(spark, small_dir, store)
    same_rows(incremental.table_rows(store, "raw.prices").select(*BAR_COLUMNS, "response_id").collect(),
              raw_rows(spark, small_dir, keep=("response_id",)).collect())
    months = month_parts(store, "bronze.prices").values()
    same_rows(spark.read.parquet(*months).select(*BAR_COLUMNS).collect(),
              bronze_prices(raw_rows(spark, small_dir)).collect())


@pytest.mark.parametrize("stop", ["new_part", "commit"])
def test_bronze_merge_survives_a_stop(spark, small_dir, monkeypatch, stop):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-"))
    assert incremental.merge_pending(spark, small_dir, store, loads_per_run=4)
    before = store.parts("bronze.prices")

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            incremental.merge_pending(spark, small_dir, store)
    assert store.parts("bronze.prices") == before
    assert incremental.merge_pending(spark, small_dir, store)
    months = month_parts(store, "bronze.prices").values()
    same_rows(spark.read.parquet(*months).select(*BAR_COLUMNS).collect(),
              bronze_prices(raw_rows(spark, small_dir)).collect())


def test_held_result_outlives_reruns_and_parallel_runs(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="parallel-"))
    held = layers.NightlyJob(spark, small_dir, store=store).run(upto="raw")["raw"]
    rows = held.count()
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(layers.NightlyJob(spark, small_dir, store=store).run) for _ in range(2)]
        labels = [r.result()["gold_labels"].count() for r in runs]
    assert labels[0] == labels[1] == store.read("gold.labels").count()
    assert held.count() == rows and held.where("ticker is null").count() == 0


def test_streaming_ingest_restart_does_not_repeat(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    for _ in range(2):
        streams.stream_ingest(streams.streaming_raw(spark, small_dir), f"{out}/raw", f"{out}/checkpoint")
    got = spark.read.parquet(f"{out}/raw").count()
    want = ingest_prices(read_source(spark, small_dir, "price_responses"), read_source(spark, small_dir, "universe")).count()
    assert got == want


def test_nightly_rerun_is_idempotent(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="nightly-"))
    counts = []
    for _ in range(2):
        job = layers.NightlyJob(spark, small_dir, store=store)
        job.run()
        counts.append([store.read(t).count() for t in
                       ["raw.prices", "bronze.prices", "silver.prices", "gold.features", "gold.labels"]])
    assert counts[0] == counts[1]
    raw, bronze, silver, feats, labels = counts[0]
    spy = store.read("silver.prices").filter("ticker = 'SPY'").count()
    assert bronze <= raw and silver == bronze and feats == labels == silver - spy


def test_quality_gate_stops_the_job(spark, small_dir, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="gate-"))
    job = layers.NightlyJob(spark, small_dir, store=store)
    strict = layers.raw_checks
    monkeypatch.setattr(layers, "raw_checks", lambda df: strict(df, min_rows=10**9))
    with pytest.raises(Exception, match="min_rows"):
        job.run()
    assert store.exists("raw.prices") and not store.exists("bronze.prices")


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    """A landing folder where the responses arrive as several files, in received_at order."""
    root = tempfile.mkdtemp(prefix="landing-")
    responses = read_source(spark, small_dir, "price_responses")
    (responses.repartitionByRange(6, "received_at").sortWithinPartitions("received_at")
              .write.parquet(f"{root}/price_responses.parquet"))
    read_source(spark, small_dir, "universe").coalesce(1).write.parquet(f"{root}/universe_dir")
    part = glob.glob(f"{root}/universe_dir/*.parquet")[0]
    shutil.copy(part, f"{root}/universe.parquet")
    return root


def test_streaming_jobs_over_many_micro_batches(spark, small_dir, landing):
    raw = ingest_prices(read_source(spark, small_dir, "price_responses"), read_source(spark, small_dir, "universe"),
                        keep=("response_id",))
    bronze = bronze_prices(raw.drop("response_id"))
    got_raw = streams.stream_ingest_responses(spark, landing, max_files_per_trigger=1).collect()
    assert sorted(map(tuple, got_raw), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    got_bronze = streams.stream_bronze_upsert(spark, landing, max_files_per_trigger=1).collect()
    assert sorted(map(tuple, got_bronze), key=repr) == sorted(map(tuple, bronze.collect()), key=repr)
    latest = streams.stream_latest_bars(spark, landing, max_files_per_trigger=1).collect()
    w = bronze.groupBy("ticker").agg(F.max("date").alias("date"))
    want = bronze.join(w, ["ticker", "date"]).select("ticker", "date", "open", "high", "low", "close",
                                                     "adj_close", "volume").collect()
    assert sorted(map(tuple, latest), key=repr) == sorted(map(tuple, want), key=repr)


def _preferred(rows):
    """The bronze rule written out: valid rows, then per (ticker, date) the first by volume
    descending and close, open, high, low, adj_close ascending with NULLs last."""
    def positive(r):
        return all(r[c] is not None and r[c] > 0 for c in ("volume", "close", "open", "high", "low"))

    def key(r):
        asc = [(r[c] is None, r[c] if r[c] is not None else 0.0) for c in ("close", "open", "high", "low", "adj_close")]
        return (-r["volume"], *asc)

    best = {}
    for r in filter(positive, rows):
        k = (r["ticker"], r["date"])
        if k not in best or key(r) < key(best[k]):
            best[k] = r
    return best


def _secondary_rows(spark, data_dir):
    active = {r["ticker"] for r in read_source(spark, data_dir, "universe").filter("active").collect()}
    rows = []
    for f in read_source(spark, data_dir, "vendor_files").collect():
        reason, _, parsed = parse_directly(f["content"])
        if reason is None and f["ticker"] in active:
            for p in parsed:
                if p[0] is not None and dt.date(2013, 1, 1) <= p[0] < dt.date(2024, 10, 31):
                    rows.append(dict(zip(BAR_COLUMNS, (*p, f["ticker"]))))
    return rows
