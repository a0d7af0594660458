"""Streaming jobs: restart from the checkpoint, re-delivered files, out-of-order arrival.

Each test lands a table as several Parquet files (the order files arrive in),
runs the stream over part of them, stops, lands the rest -- including a copy
of an already delivered file -- and restarts from the same checkpoint.  The
final table must equal the answer computed over the distinct source rows.
"""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import canon_rows, duck

from ledger_audit.streaming import ledger as stream_ledger


def land(src_dir: str, name: str, dest: Path, parts: int, order: str, first: int) -> list:
    """Split table ``name`` into ``parts`` files sorted by ``order``; write the first
    ``first`` of them under ``dest/{name}.parquet`` and return the remaining tables."""
    table = pq.read_table(Path(src_dir) / f"{name}.parquet").sort_by(order)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    folder = dest / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    for i, c in enumerate(chunks[:first]):
        pq.write_table(c, folder / f"part-{i:03d}.parquet")
    return chunks


def land_rest(dest: Path, name: str, chunks: list, first: int, redeliver: int | None = 0) -> None:
    folder = dest / f"{name}.parquet"
    for i, c in enumerate(chunks[first:], start=first):
        pq.write_table(c, folder / f"part-{i:03d}.parquet")
    if redeliver is not None:
        # The same rows again under a new file name, as a re-sent upload.
        pq.write_table(chunks[redeliver], folder / "part-resent.parquet")


@pytest.fixture()
def landing(tmp_path, odd):
    return tmp_path / "landing", tmp_path / "work", odd


def test_ingest_survives_restart_and_redelivery(spark, landing):
    dest, work, odd = landing
    chunks = land(odd, "jib_lines", dest, 4, "loaded_at", 2)
    stream_ledger.ingest(spark, str(dest), str(work), max_files_per_trigger=1)
    land_rest(dest, "jib_lines", chunks, 2)
    table = stream_ledger.ingest(spark, str(dest), str(work), max_files_per_trigger=1)
    got = spark.read.parquet(table).select("row_id", "invoice_no", "gross_amt", "loaded_at").toPandas()
    want = duck(odd, "SELECT DISTINCT row_id, invoice_no, gross_amt, loaded_at FROM jib_lines")
    cols = ["row_id", "invoice_no", "gross_amt", "loaded_at"]
    assert got.row_id.is_unique
    assert canon_rows(got, cols) == canon_rows(want, cols)


def test_material_invoices_match_batch_totals(spark, landing):
    dest, work, odd = landing
    chunks = land(odd, "jib_lines", dest, 3, "loaded_at", 1)
    stream_ledger.material_invoices(spark, str(dest), str(work), max_files_per_trigger=1)
    land_rest(dest, "jib_lines", chunks, 1)
    stream_ledger.material_invoices(spark, str(dest), str(work), max_files_per_trigger=1)
    got = stream_ledger.invoice_table(spark, str(work)).toPandas()
    want = duck(odd, """
        WITH g AS (SELECT vendor_name, invoice_no, property, billing_cat, gross_amt FROM jib_lines GROUP BY ALL),
        t AS (SELECT invoice_no, CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS invoice_total
              FROM g WHERE invoice_no IS NOT NULL GROUP BY 1),
        l AS (SELECT invoice_no, max(loaded_at) AS last_loaded FROM jib_lines GROUP BY 1)
        SELECT invoice_no, invoice_total,
               abs(invoice_total) >= 2000 AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
                 AS material, last_loaded
        FROM t JOIN l USING (invoice_no)
    """)
    cols = ["invoice_no", "invoice_total", "material", "last_loaded"]
    assert canon_rows(got, cols) == canon_rows(want, cols)


def test_late_alerts_once_each(spark, landing):
    dest, work, odd = landing
    chunks = land(odd, "jib_lines", dest, 3, "loaded_at", 2)
    stream_ledger.late_line_alerts(spark, str(dest), str(work), max_files_per_trigger=1)
    land_rest(dest, "jib_lines", chunks, 2, redeliver=0)
    table = stream_ledger.late_line_alerts(spark, str(dest), str(work), max_files_per_trigger=1)
    got = spark.read.parquet(table).toPandas()
    want = duck(odd, r"""
        WITH p AS (SELECT DISTINCT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines),
        d AS (SELECT row_id, invoice_no, loaded_at,
                CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
                     WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                          THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
                     WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
                END AS inv_ts FROM p)
        SELECT row_id, invoice_no, inv_ts, loaded_at FROM d
        WHERE inv_ts IS NOT NULL AND loaded_at > inv_ts + INTERVAL 90 DAY
    """)
    cols = ["row_id", "invoice_no", "inv_ts", "loaded_at"]
    assert got.row_id.is_unique
    assert canon_rows(got, cols) == canon_rows(want, cols)


def test_vendor_daily_loads_after_restart(spark, landing):
    dest, work, odd = landing
    chunks = land(odd, "jib_lines", dest, 3, "row_id", 1)
    stream_ledger.vendor_daily_loads(spark, str(dest), str(work), max_files_per_trigger=1)
    land_rest(dest, "jib_lines", chunks, 1, redeliver=None)
    stream_ledger.vendor_daily_loads(spark, str(dest), str(work), max_files_per_trigger=1)
    got = stream_ledger.stream_vendor_daily_loads_job(spark, str(dest), str(work)).toPandas()
    want = duck(odd, """
        SELECT vendor_code, CAST(loaded_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines,
               CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS gross,
               CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
        FROM jib_lines GROUP BY 1, 2
    """)
    cols = ["vendor_code", "day", "lines", "gross", "invoices"]
    assert canon_rows(got, cols) == canon_rows(want, cols)


def test_ingest_keeps_every_line_whatever_its_load_time(spark, sf0001, tmp_path):
    # Files in ledger order mix load times years apart; the first one is sent again later.
    table = pq.read_table(Path(sf0001) / "jib_lines.parquet").sort_by("row_id")
    folder, third = tmp_path / "landing" / "jib_lines.parquet", table.num_rows // 3 + 1
    folder.mkdir(parents=True)
    for i, part in enumerate((0, 1, 2)):
        pq.write_table(table.slice(part * third, third), folder / f"part-{i}.parquet")
    for sent in ("once", "again"):
        path = stream_ledger.ingest(spark, str(tmp_path / "landing"), str(tmp_path / "work"), max_files_per_trigger=1)
        got = sorted(r.row_id for r in spark.read.parquet(path).select("row_id").collect())
        assert got == table["row_id"].to_pylist()
        pq.write_table(table.slice(0, third), folder / f"part-{sent}.parquet")


def test_lines_of_many_load_days_make_few_files(spark, tmp_path):
    start = dt.datetime(2020, 1, 1)
    lines = pa.table({
        "row_id": pa.array(range(500), pa.int64()),
        "invoice_no": [f"A-{i}" for i in range(500)],
        "inv_date": ["2019-01-01"] * 500,
        "loaded_at": pa.array([start + dt.timedelta(days=i) for i in range(500)], pa.timestamp("us")),
    })
    folder = tmp_path / "jib_lines.parquet"
    folder.mkdir()
    pq.write_table(lines, folder / "part-0.parquet")
    for n, job in enumerate((stream_ledger.ingest, stream_ledger.late_line_alerts)):
        table = job(spark, str(tmp_path), str(tmp_path / f"work-{n}"))
        assert spark.read.parquet(table).count() == 500
        assert len(list(Path(table).rglob("*.parquet"))) < 50


def test_alerts_sent_again_are_recognised_on_any_load_day(spark, tmp_path):
    start = dt.datetime(2020, 1, 1)
    folder = tmp_path / "jib_lines.parquet"
    folder.mkdir()
    for part, ids in enumerate((range(0, 60), range(30, 90))):
        pq.write_table(pa.table({
            "row_id": pa.array(ids, pa.int64()),
            "invoice_no": [f"A-{i}" for i in ids],
            "inv_date": ["2019-01-01"] * len(ids),
            "loaded_at": pa.array([start + dt.timedelta(days=i) for i in ids], pa.timestamp("us")),
        }), folder / f"part-{part}.parquet")
        table = stream_ledger.late_line_alerts(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted(r.row_id for r in spark.read.parquet(table).collect()) == list(range(90))
    assert len(list(Path(table).glob("*=*"))) == 2
