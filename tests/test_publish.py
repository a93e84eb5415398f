"""Publishing jobs: what lands on a topic reads back equal to what was sent."""

import json
import os


import brute
from reelmood.plans import crawl as C
from reelmood.plans import dumps as D
from reelmood.sources.tables import read_table
from reelmood.sources.topics import read_topic


def test_ingest_publishes_documents_and_rejects(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    cat, rev = read_table(spark, tables, "catalog_pages"), read_table(spark, tables, "review_pages")
    docs = C.ingest(cat, rev, f"{scratch}/topic", f"{scratch}/rejected", f"{scratch}/snapshot")
    sent = sorted(json.dumps(json.loads(r.document), sort_keys=True) for r in docs.collect())
    topic = read_topic(spark, f"{scratch}/topic").collect()
    assert sorted(json.dumps(json.loads(r.msg_value), sort_keys=True) for r in topic) == sent
    assert len({r.msg_offset for r in topic}) == len(topic) and all(r.msg_key is None for r in topic)
    snap = spark.read.text(C.latest_snapshot_path(spark, f"{scratch}/snapshot")).collect()
    assert sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in snap) == sent
    assert spark.read.parquet(f"{scratch}/rejected").count() == C.rejected_api_responses(spark, tables).count()


def test_ndjson_replay_and_array_repair(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    lines = read_table(spark, tables, "dump_lines")
    D.replay_ndjson_dump(lines, f"{scratch}/topic", f"{scratch}/rejected")
    want = sorted(r.line for r in lines.collect() if r.file_path.endswith(".ndjson") and brute.parse_object(r.line) is not None)
    got = sorted(r.msg_value for r in read_topic(spark, f"{scratch}/topic").collect())
    assert got == want
    bad = spark.read.parquet(f"{scratch}/rejected").collect()
    assert all(brute.parse_object(r.line) is None and not brute.is_blank(r.line) for r in bad)

    repaired = D.convert_array_dump_to_ndjson(spark, tables)
    D.write_ndjson_files(repaired, f"{scratch}/ndjson")
    files = {}
    for root, _, names in os.walk(f"{scratch}/ndjson"):
        for n in names:
            if n.startswith("part-"):
                with open(os.path.join(root, n), encoding="utf-8") as fh:
                    files.setdefault(os.path.basename(root), []).extend(fh.read().splitlines())
    want = {}
    for r in repaired.orderBy("file_path", "line_no").collect():
        want.setdefault(r.file_path, []).append(r.line)
    assert sorted(files.values()) == sorted(want.values())

    D.replay_dump_slice(lines, f"{scratch}/slice")
    got = sorted(r.msg_value for r in read_topic(spark, f"{scratch}/slice").collect())
    assert got == sorted(r.line for r in D.publish_dump_slice(spark, tables).collect())
