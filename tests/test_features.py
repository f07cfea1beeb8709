"""Feature records and labels from raw lines and from the typed table."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from flowcut.operators import features as FT

FULL_TCP = (
    '{"flow_id":7,"src_ip":"10.0.0.1","dest_ip":"192.0.2.9","src_port":50000,"dst_port":443,"proto":"TCP",'
    '"first_seen":1700001234.25,"duration":0.06,"c_to_s_init_win":64240,"s_to_c_init_win":65160,'
    '"ndpi":{"encrypted":1,"hostname":"example.org","proto":"TLS","category":"Web"},'
    '"xfer":{"data_ratio":-0.652,"src2dst_packets":2,"src2dst_bytes":240,"dst2src_packets":3,'
    '"dst2src_bytes":1140,"dst2src_goodput_bytes":1000},'
    '"iat":{"flow_avg":20.5,"flow_stddev":14.1,"c_to_s_avg":21,"c_to_s_max":22,"s_to_c_avg":50},'
    '"pktlen":{"c_to_s_avg":120,"c_to_s_stddev":46,"s_to_c_avg":570,"s_to_c_stddev":496},'
    '"plen_bins":{"normalized":"0,75,0,25"},'
    '"tcp_flags":{"ack_count":15,"psh_count":9,"syn_count":3,"src2dst_ack_count":7,"src2dst_psh_count":4,'
    '"src2dst_syn_count":1,"dst2src_ack_count":8,"dst2src_psh_count":5,"dst2src_syn_count":2}}'
)
FULL_TCP_RECORD = (
    '{"id":"7","network":{"src":"10.0.0.1","dst":"192.0.2.9","sp":50000,"dp":443,"proto":"TCP","enc":1},'
    '"context":{"host":"example.org","start":1234.25,"dur":0.06},'
    '"volumes":{"ratio":-0.652,"s2d_pkts":2,"s2d_bytes":240,"d2s_pkts":3,"d2s_bytes":1140,"d2s_gp":1000},'
    '"timings":{"f_avg":20.5,"f_std":14.1,"c2s":{"avg":21,"max":22},"s2c":{"avg":50}},'
    '"pkts_stats":{"c2s":{"avg":120,"std":46},"s2c":{"avg":570,"std":496},"bins":{"b1":75,"b3":25}},'
    '"tcp":{"wins":{"c2s":64240,"s2c":65160},"f_total":{"ack":15,"psh":9,"syn":3},'
    '"f_s2d":{"ack":7,"psh":4,"syn":1},"f_d2s":{"ack":8,"psh":5,"syn":2}}}'
)
SMALLEST_RECORD = (
    '{"id":"0","network":{"src":"0.0.0.0","dst":"0.0.0.0","sp":0,"dp":0,"proto":"UNK","enc":0},'
    '"context":{"host":"none","start":0,"dur":0},'
    '"volumes":{"ratio":0,"s2d_pkts":0,"s2d_bytes":0,"d2s_pkts":0,"d2s_bytes":0,"d2s_gp":0},'
    '"timings":{"f_avg":0,"f_std":0,"c2s":{"avg":0,"max":0},"s2c":{"avg":0}},'
    '"pkts_stats":{"c2s":{"avg":0,"std":0},"s2c":{"avg":0,"std":0}},"tcp":null}'
)


def pairs(text):
    """Parsed JSON with key order kept and numbers compared by value (21 equals 21.0)."""
    def number(value):
        return float(value)
    return json.loads(text, object_pairs_hook=list, parse_int=number, parse_float=number)


def line_records(spark, lines):
    rows = [("/x/cap_ndpiReader.json", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    return FT.records_from_lines(FT.parse_lines(df))


def rendered(records):
    return records.select(
        "seq", "keep", "keep_v1", FT.feature_json().alias("feature"), FT.truth_entry_json().alias("truth")
    ).orderBy("seq").collect()


def test_golden_records_from_lines(spark):
    rows = rendered(line_records(spark, [FULL_TCP, '{"src_ip":null}']))
    assert pairs(rows[0]["feature"]) == pairs(FULL_TCP_RECORD)
    assert rows[0]["truth"] == '"7":{"proto":"TLS","cat":"Web"}'
    assert pairs(rows[1]["feature"]) == pairs(SMALLEST_RECORD)
    assert rows[1]["truth"] == '"0":{"proto":"unknown","cat":"unknown"}'


def test_golden_record_from_typed_table(spark):
    lines = spark.createDataFrame([(FULL_TCP,)], "line string")
    schema = (
        "flow_id BIGINT, src_ip STRING, dest_ip STRING, src_port BIGINT, dst_port BIGINT, proto STRING, "
        "first_seen DOUBLE, duration DOUBLE, c_to_s_init_win BIGINT, s_to_c_init_win BIGINT, "
        "ndpi STRUCT<encrypted: BIGINT, hostname: STRING, proto: STRING, category: STRING>, "
        "xfer STRUCT<data_ratio: DOUBLE, src2dst_packets: BIGINT, src2dst_bytes: BIGINT, dst2src_packets: BIGINT, "
        "dst2src_bytes: BIGINT, dst2src_goodput_bytes: BIGINT>, "
        "iat STRUCT<flow_avg: DOUBLE, flow_stddev: DOUBLE, c_to_s_avg: DOUBLE, c_to_s_max: DOUBLE, s_to_c_avg: DOUBLE>, "
        "pktlen STRUCT<c_to_s_avg: DOUBLE, c_to_s_stddev: DOUBLE, s_to_c_avg: DOUBLE, s_to_c_stddev: DOUBLE>, "
        "plen_bins STRUCT<normalized: STRING>, "
        "tcp_flags STRUCT<ack_count: BIGINT, psh_count: BIGINT, syn_count: BIGINT, src2dst_ack_count: BIGINT, "
        "src2dst_psh_count: BIGINT, src2dst_syn_count: BIGINT, dst2src_ack_count: BIGINT, "
        "dst2src_psh_count: BIGINT, dst2src_syn_count: BIGINT>"
    )
    typed = lines.select(F.from_json("line", schema).alias("r")).select(
        F.lit("cap").alias("capture"), F.lit(0).cast("bigint").alias("seq"), "r.*"
    )
    row = rendered(FT.records_from_table(typed))[0]
    assert pairs(row["feature"]) == pairs(FULL_TCP_RECORD)
    text = row["feature"]
    assert text.index('"sp":50000,') > 0  # counters of the typed table print as integers


DIRTY = [
    ("", False, False),
    ('{"src_ip":', False, False),
    ('{"first_seen":1}', False, False),
    ('[{"src_ip":"a"}]', False, False),
    ('{"src_ip":"a"}', True, False),
    ('{"src_ip":null,"first_seen":null}', True, True),
    ('{"src_ip":5,"first_seen":"7"}', True, True),
    ('{"src_ip":"","first_seen":1}', True, True),
    ('{"xfer":5,"src_ip":"a","first_seen":1}', True, True),
    ('{"src_ip":"a","first_seen":1,"proto":"tcp"}', True, True),
    ('{"src_ip":"a","first_seen":1,"plen_bins":{"normalized":null}}', True, True),
    ('{"src_ip":"a","first_seen":1,"flow_id":3.9}', True, True),
    ('{"Src_IP":"a","first_seen":1}', False, False),
    ('{"src_ip":"a","src_ip":"b"}', False, False),
    ('  {"src_ip":"a"}  ', True, False),
]


def test_dirty_lines(spark):
    rows = rendered(line_records(spark, [line for line, _, _ in DIRTY]))
    assert [(r["keep"], r["keep_v1"]) for r in rows] == [(v2, v1) for _, v2, v1 in DIRTY]
    by_line = {DIRTY[r["seq"]][0]: dict(pairs(r["feature"])) for r in rows}
    record = by_line['{"src_ip":5,"first_seen":"7"}']
    assert dict(record["network"])["src"] == "0.0.0.0"
    assert dict(record["context"])["start"] == 0
    assert dict(by_line['{"src_ip":"","first_seen":1}']["network"])["src"] == ""
    assert all(v == 0 for _, v in by_line['{"xfer":5,"src_ip":"a","first_seen":1}']["volumes"])
    assert by_line['{"src_ip":"a","first_seen":1,"proto":"tcp"}']["tcp"] is None
    stats = dict(by_line['{"src_ip":"a","first_seen":1,"plen_bins":{"normalized":null}}']["pkts_stats"])
    assert stats["bins"] == []
    assert by_line['{"src_ip":"a","first_seen":1,"flow_id":3.9}']["id"] == "3"


@pytest.mark.parametrize(
    "value, expected",
    [("3.9", "3"), ("-2.5", "-2"), ("5e9", "5000000000"), ("true", "1"), ("false", "0"), ('"12"', "0"),
     ("null", "0"), ("[1]", "0"), ("{}", "0"), ("42", "42")],
)
def test_flow_id_rule(spark, value, expected):
    rows = rendered(line_records(spark, ['{"src_ip":"a","flow_id":%s}' % value]))
    assert dict(pairs(rows[0]["feature"]))["id"] == expected
