"""Audit lines from alert payloads, including malformed ones (all payloads here are made up for the test)."""

from trafficlens.operators.alerts import audit_lines

PREFIX = "Forbidden request from "


def test_audit_lines(spark):
    payloads = [
        ("1", b'{"country":"iran","path":"/a","object_name":"a","timestamp":"t"}'),
        ("2", b'{"country":null}'),
        ("3", b"{}"),
        ("4", b"oops"),
        ("5", b"\xff\xfe{}"),
        ("6", b"[1]"),
        ("7", b"7"),
        ("8", b"null"),
        ("9", b' {"country": 42, "path": true, "object_name": "o", "timestamp": "t  "} '),
        ("10", b'{"country":"x","country":"cuba","path":"/p","object_name":"p","timestamp":"t"}'),
        ("11", b""),
        ("12", b'"iran"'),
        ("1", b'{"country":"iran","path":"/a","object_name":"a","timestamp":"t"}'),
    ]
    df = spark.createDataFrame([(m, None, bytearray(d)) for m, d in payloads],
                               "message_id string, publish_time timestamp, data binary")
    got = {r.message_id: r.line[len(PREFIX):] for r in audit_lines(spark, df).collect()}
    unknown = "country=? path=? object_name=? at ?"
    assert got == {
        "1": "country=iran path=/a object_name=a at t",
        "2": "country=None path=? object_name=? at ?",
        "3": unknown, "4": unknown, "5": unknown, "11": unknown,
        "9": "country=42 path=True object_name=o at t",
        "10": "country=cuba path=/p object_name=p at t",
    }


def test_payloads_of_several_values_are_not_json(spark):
    payloads = [b"1,2", b"1],[2", b'1,"a":2', b'{"country":"x"} y', b'{"country":"x"}{}', b'{"country":"x"}]', b'{"country":"x"},',
                b',{"country":"x"}', b'"a","b"', b'{"country":"x"', b" "]
    df = spark.createDataFrame([(str(i), bytearray(d)) for i, d in enumerate(payloads)], "message_id string, data binary")
    lines = [r.line for r in audit_lines(spark, df).collect()]
    assert lines == [PREFIX + "country=? path=? object_name=? at ?"] * len(payloads)
