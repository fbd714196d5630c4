"""Reading delivery CSV files from storage: binding, strictness and file order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from helpers import rows
from spendscope.operators.cleaning import clean_rows
from spendscope.operators.ordering import keep_first
from spendscope.sources.csv_files import FeedFormatError, read_transactions

HEADER = "id_transaccion,id_cliente,fecha_hora,monto_usd,tipo_comercio,estado_transaccion"


def _write(folder: Path, name: str, lines: list[str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_columns_bind_by_name_with_quotes_and_missing_tokens(spark, tmp_path):
    # Made-up delivery file for the test.
    path = _write(tmp_path / "in", "day.csv", [
        "estado_transaccion,canal,monto_usd,id_transaccion,fecha_hora,id_cliente,tipo_comercio",
        'aprobada,web,12.5,T-1,2026-06-01 10:00:00,C-1,"nacional, ""kiosco"""',
        "rechazada,pos,NA,T-2,2026-06-01 11:00:00,C-2,internacional",
        "aprobada,pos,,T-3,,C-3,",
    ])
    got = sorted(rows(read_transactions(spark, path)), key=lambda r: r[1])
    assert [r[1:] for r in got] == [
        (2, "T-1", "C-1", dt.datetime(2026, 6, 1, 10), Decimal("12.5"), 'nacional, "kiosco"',
         "aprobada"),
        (3, "T-2", "C-2", dt.datetime(2026, 6, 1, 11), None, "internacional", "rechazada"),
        (4, "T-3", "C-3", None, None, None, "aprobada"),
    ]
    cleaned = {r["txn_id"]: r["amount_usd"] for r in clean_rows(read_transactions(spark, path)).collect()}
    assert cleaned["T-2"] == Decimal("0.00")


@pytest.mark.parametrize("bad_line", [
    "T-9,C-9,2026-06-01 10:00:00,abc,nacional,aprobada",
    "T-9,C-9,2026-06-01 10:00:00,1.005,nacional,aprobada",
    "T-9,C-9,junk,1.00,nacional,aprobada",
    "T-9,C-9,2026-06-31 10:00:00,1.00,nacional,aprobada",
    "T-9,C-9,2026-06-01 10:00:00,1.00,nacional",
    "T-9,C-9,2026-06-01 10:00:00,1.00,nacional,aprobada,extra",
])
def test_bad_rows_raise(spark, tmp_path, bad_line):
    path = _write(tmp_path / "in", "bad.csv", [HEADER, bad_line])
    with pytest.raises(Exception):
        read_transactions(spark, path).collect()


def test_missing_column_and_disagreeing_headers_raise(spark, tmp_path):
    lacking = _write(tmp_path / "a", "x.csv", [HEADER.rsplit(",", 1)[0],
                                               "T-1,C-1,2026-06-01 10:00:00,1.00,nacional"])
    with pytest.raises(FeedFormatError):
        read_transactions(spark, lacking)
    folder = tmp_path / "b"
    _write(folder, "1.csv", [HEADER, "T-1,C-1,2026-06-01 10:00:00,1.00,nacional,aprobada"])
    reordered = ",".join(reversed(HEADER.split(",")))
    _write(folder, "2.csv", [reordered, "aprobada,nacional,2.00,2026-06-01 10:00:00,C-2,T-2"])
    with pytest.raises(Exception):
        read_transactions(spark, str(folder)).collect()


def test_first_row_by_path_and_position_survives_small_splits(spark, tmp_path):
    folder = tmp_path / "split"
    big = [HEADER] + [f"T-{i % 700},C-{i % 13},2026-06-01 10:{i % 60:02d}:00,{i}.00,nacional,aprobada"
                      for i in range(3000)]
    _write(folder, "a.csv", big)
    _write(folder, "b.csv", [HEADER, "T-1,C-X,2026-06-01 09:00:00,5.00,nacional,aprobada"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        feed = read_transactions(spark, str(folder))
        kept = {r["txn_id"]: (Path(r["source_file"]).name, r["source_line"], r["amount_usd"])
                for r in keep_first(feed).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(kept) == 700
    for i in range(700):
        assert kept[f"T-{i}"] == ("a.csv", i + 2, Decimal(i))
