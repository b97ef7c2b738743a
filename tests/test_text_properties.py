"""Trimming and client-time parsing equal direct Python implementations on random inputs."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from trafficlens.functions.requests import parse_client_time
from trafficlens.functions.text import trim_ws

SPACES = [" ", "\t", "\n", "\xa0", "　", " ", "\x1c", "​", "﻿", "\x85"]
LETTERS = ["a", "Iran", "é", "x y", "-", "1"]
TIME = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}")


def test_trim_matches_python_strip(spark):
    rng = random.Random(5)
    values = ["".join(rng.choice(SPACES + LETTERS) for _ in range(rng.randrange(0, 8))) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", trim_ws(F.col("v")).alias("t")).collect()}
    assert all(got[i] == v.strip() for i, v in enumerate(values))


def _python_parse(value):
    if not TIME.fullmatch(value):
        return None
    try:
        return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_client_time_matches_strptime(spark):
    rng = random.Random(9)
    def field(lo, hi):
        n = rng.randrange(lo, hi)
        return str(n).zfill(rng.choice([1, 2])) if rng.random() < 0.9 else rng.choice(["", "x", "٣", "1.5"])
    values = []
    for _ in range(3000):
        v = f"{rng.randrange(1990, 2031)}-{field(0, 14)}-{field(0, 33)} {field(0, 26)}:{field(0, 62)}:{field(0, 62)}"
        values.append(rng.choice([v, v, v, v.replace(" ", "T"), v + ".5", " " + v]))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", parse_client_time(F.col("v")).alias("t")).collect()}
    assert all(got[i] == _python_parse(v) for i, v in enumerate(values))
