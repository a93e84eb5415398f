"""Dump-file jobs against Python and DuckDB statements."""

import re

import duckdb
import pytest

import brute
from reelmood.plans import dumps as D
from reelmood.sources import dumps as SD


def _repair(line):
    line = re.sub(r"[ \t\n\x0b\f\r]+$", "", line)
    return re.sub(r"[ \t\n\x0b\f\r]*,$", "", line)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_dump_jobs(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    lines = spark.read.parquet(f"{tables}/dump_lines.parquet").collect()

    want = {}
    for r in lines:
        if r.file_path.endswith(".ndjson") and not brute.is_blank(r.line):
            o = brute.parse_object(r.line)
            mid = int(o["id"]) if o is not None and brute.is_whole_int(o.get("id")) else None
            want[r.line_id] = (r.file_path, r.line_no, o is not None, mid)
    got = {
        r.line_id: (r.file_path, r.line_no, r.accepted, r.movie_id)
        for r in D.publish_movies_from_ndjson_dump(spark, tables).collect()
    }
    assert got == want

    fixed = {}
    for r in lines:
        if r.file_path.endswith(".json"):
            x = _repair(r.line)
            if x not in ("", "[", "]"):
                fixed[(r.file_path, r.line_no)] = x
    got = {(r.file_path, r.line_no): r.line for r in D.convert_array_dump_to_ndjson(spark, tables).collect()}
    assert got == fixed

    want = {}
    for f in {k[0] for k in fixed}:
        keys = sorted(k for k in fixed if k[0] == f)[:100]
        for i, k in enumerate(keys):
            want[k] = (i + 1, fixed[k])
    got = {(r.file_path, r.line_no): (r.rank, r.line) for r in D.publish_dump_slice(spark, tables).collect()}
    assert got == want


def test_duckdb_statements_agree(spark, data_root):
    tables = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dump_lines AS SELECT * FROM read_parquet('{tables}/dump_lines.parquet')")
    for sql, job in ((D.CONVERT_ARRAY_DUMP_TO_NDJSON_SQL, D.convert_array_dump_to_ndjson), (D.PUBLISH_DUMP_SLICE_SQL, D.publish_dump_slice)):
        ddb = sorted(tuple(r) for r in con.execute(sql).fetchall())
        got = sorted(tuple(r) for r in job(spark, tables).collect())
        assert got == ddb


def test_first_lines_keeps_a_hundred_per_file(spark):
    # Made-up dump lines: one long file and one short file.
    rows = [("a.json", i, f'{{"id": {i}}},') for i in range(250)] + [("b.json", i, f'{{"id": {i}}}') for i in range(3)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    out = SD.first_lines(SD.repair_array_dump(df), 100).collect()
    assert sum(1 for r in out if r.file_path == "a.json") == 100
    assert max(r.line_no for r in out if r.file_path == "a.json") == 99
    assert {r.line for r in out if r.file_path == "b.json"} == {'{"id": 0}', '{"id": 1}', '{"id": 2}'}


def test_ndjson_files_read_line_by_line(spark, scratch):
    # Made-up dump file with a blank line, a CR line and a malformed line.
    path = f"{scratch}/dump.ndjson"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"id": 1}\n\n\r\n{"id": 2}\n{bad\n')
    got = sorted(r.line for r in SD.read_ndjson_files(spark, path).collect())
    assert got == ['{"id": 1}', '{"id": 2}', "{bad"]
