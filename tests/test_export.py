"""Summaries written as lines of JSON, one folder per cycle."""

from __future__ import annotations

import json

from tidemark import jobs, schemas
from tidemark.operators import summary
from tidemark.plans import reference_sql as ref

from compare import assert_same, duck
from market_rows import SCENARIO_SUMMARIES

ROWS = "cycle_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SUMMARY.fields)


def test_writing_a_cycle_again_replaces_only_its_folder(spark, tmp_path):
    rows, folder = sorted(SCENARIO_SUMMARIES, key=str), str(tmp_path / "out")
    lines = summary.ndjson_lines(spark.createDataFrame(rows + [(7, None, None, 1, 0, None, None)], ROWS))
    summary.write_ndjson_by_cycle(lines, folder)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "out").glob("cycle_id=[27]/part-*")}
    summary.write_ndjson_by_cycle(lines.where("cycle_id = 5"), folder)
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "out").glob("cycle_id=[27]/part-*")} == untouched
    found = summary.read_ndjson_by_cycle(spark, folder)
    assert sorted(map(str, found.collect())) == sorted(map(str, lines.collect()))
    empty = json.loads(found.where("cycle_id = 7").first().line)
    assert empty == {"quote_currency": None, "volume": None, "trades": 1, "unique_product_id": 0, "first_trade_at": None, "last_trade_at": None}


def test_exported_lines_hold_the_summaries(spark, small_dir, tmp_path):
    written = jobs.summary_ndjson_export(spark, small_dir, str(tmp_path / "out"))
    typed = written.selectExpr("cycle_id", f"from_json(line, '{schemas.SUMMARY.simpleString()[7:-1].replace(':', ' ')}') AS s").select("cycle_id", "s.*")
    assert_same(typed, duck(small_dir), ref.SUMMARY_BACKFILL_SQL)
