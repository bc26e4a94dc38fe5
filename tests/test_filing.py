"""From raw text files to filed reports in one call."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from tests.fixtures import CASH_FILE, DISTANCE_LINES, EXPECTED, ELECTRONIC_FILE, log_rows
from tollway.plans import filing
from tollway.plans.filing import file_truck_reports


@pytest.fixture()
def raw(tmp_path):
    for name in (CASH_FILE, ELECTRONIC_FILE):
        path = tmp_path / "raw files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\r\n" for _, f, _, _, line in log_rows() if f == name), encoding="utf-8")
    (tmp_path / "dis_station.csv").write_text("\n".join(DISTANCE_LINES), encoding="utf-8")
    return f"{tmp_path}/raw files/*/exlist*.csv", f"{tmp_path}/dis_station.csv", f"{tmp_path}/out"


def _filed(out, report):
    paths = glob.glob(f"{out}/{report}/tolerance=0.25/tariff_id=default/part-*.csv")
    assert len(paths) == 1
    with open(paths[0], encoding="utf-8", newline="") as file:
        text = file.read()
    rows = [tuple(r) for r in csv.reader(text.splitlines())]
    assert all(line.startswith('"') and line.endswith('"') and line.count('"') == 2 * len(rows[0]) for line in text.splitlines())
    assert rows == sorted(rows)
    return [(*r[:2], *map(float, r[2:])) for r in rows]


def test_one_run_stores_tables_and_files_reports(spark, raw):
    rows = file_truck_reports(spark, *raw)
    out = raw[2]
    for report, query in (("repriced", "all_daily_by_class"), ("retained", "retained_revenue"), ("at_risk", "potential_loss")):
        got, want = _filed(out, report), sorted(EXPECTED[query])
        assert [r[:2] for r in got] == [r[:2] for r in want]
        assert [v for r in got for v in r[2:]] == pytest.approx([v for r in want for v in r[2:]])
    assert {(r.period, r.vehicle_class): r.weight_revenue for r in rows.collect()}[("2017-01-01", "11")] == 160.0
    assert os.path.isdir(f"{out}/trips/month=2017-01/channel=cash") and os.path.isdir(f"{out}/distances")


def test_a_stopped_run_leaves_no_partial_report_and_can_go_on(spark, raw, monkeypatch):
    write = filing.write_report

    def stop_at_retained(df, path):
        write(df, path)
        if "retained_revenue" in df.columns:
            raise RuntimeError("stopped")

    monkeypatch.setattr(filing, "write_report", stop_at_retained)
    with pytest.raises(RuntimeError):
        file_truck_reports(spark, *raw)
    left = [name for _, folders, files in os.walk(f"{raw[2]}/retained") for name in folders + files]
    assert "tariff_id=default" not in left and not any(name.startswith("part") for name in left)
    assert _filed(raw[2], "repriced")
    monkeypatch.setattr(filing, "write_report", write)
    file_truck_reports(spark, *raw)
    assert _filed(raw[2], "retained") and _filed(raw[2], "at_risk")
