"""Spark parsers against plain-Python statements of the same rules, on generated strings."""

import csv
import io
import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineworks.functions.csv import quoted_fields
from lineworks.functions.records import basket_record, first_split, year_after_marker

ALPHABET = "ab yYear:[],\"\t\r\f\u000b.-+0123456789“”é"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, database=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

PUNCT = set(string.punctuation)
ASCII_WS = set(" \t\n\u000b\f\r")


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def year_rule(line):
    p = line.find("year")
    if p < 0:
        return None
    piece = line[p + 6 : p + 10].strip(" ")
    return int(piece) if re.fullmatch(r"[+-]?[0-9]+", piece) else None


def java_split(text, sep):
    parts = text.split(sep)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def basket_rule(line):
    if ":" not in line:
        return None
    customer, rest = line.split(":", 1)
    part = rest.split(":", 1)[0]
    lb, rb = part.find("["), part.rfind("]")
    if lb < 0 or rb < 0 or rb <= lb:
        return None
    return customer, java_split(part[lb + 1 : rb], ",")


def index_terms(line):
    tokens = [t for t in re.split("[ \t\n\r\f]+", line) if t]
    return ["".join(c for c in t if c not in PUNCT and c not in ASCII_WS and c != "”") for t in tokens]


def window_rule(line):
    words = java_split(line, " ")
    return ["".join(c for c in w if c not in PUNCT and c not in ASCII_WS and c != "“") for w in words]


@SETTINGS
@given(texts)
def test_year_rule(spark, values):
    values = [v.replace("Y", "y") + "year" + v for v in values]
    assert evaluate(spark, values, year_after_marker("v")) == [year_rule(v) for v in values]


@SETTINGS
@given(texts)
def test_first_split(spark, values):
    key, value = first_split("v")
    got = evaluate(spark, values, F.struct(key, value))
    assert [tuple(g) for g in got] == [tuple(v.split(",", 1)) if "," in v else (v, "") for v in values]


@SETTINGS
@given(texts)
def test_basket_parser(spark, values):
    got = evaluate(spark, values, basket_record("v"))
    assert [None if g is None else (g["customer"], g["products"]) for g in got] == [basket_rule(v) for v in values]


@SETTINGS
@given(st.lists(st.lists(st.text(alphabet='ab ,"', max_size=6), min_size=1, max_size=5), min_size=1, max_size=40))
def test_quoted_fields_round_trip(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    got = evaluate(spark, lines, quoted_fields("v"))
    want = [next(csv.reader(io.StringIO(line))) if line else [""] for line in lines]
    assert got == want
