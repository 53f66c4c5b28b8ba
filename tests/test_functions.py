"""Column expressions on small hand-made rows, including the awkward ones."""

import csv
import io

from lineworks.functions.csv import plain_fields, quoted_fields
from lineworks.functions.records import (
    basket_record,
    drop_trailing_empty_split,
    first_split,
    strict_date,
    strict_double,
    strict_int,
    strip_one_cr,
    year_after_marker,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_year_after_marker(spark):
    # Made-up records covering the awkward layouts.
    lines = ['{"year":1894}', '{"year":1895}', "year: 2001", '{"year":18950}', '{"id":7}', "Year: 1999",
             '{"year": 1999}', "yearly, year: 1999", "year: 19", '"year":"n/a"', "year", None]
    got = one_col(spark, lines, year_after_marker("v"))
    assert got == [1894, 1895, 2001, 1895, None, None, 199, None, 19, None, None, None]


def test_first_split(spark):
    # Made-up records covering the awkward layouts.
    df = spark.createDataFrame([("1,ann",), ("2,bo,x",), ("3",), (",r",), (" A1,x",), ("",)], "v string")
    k, v = first_split("v")
    assert [tuple(r) for r in df.select(k, v).collect()] == [
        ("1", "ann"), ("2", "bo,x"), ("3", ""), ("", "r"), (" A1", "x"), ("", "")]


def test_drop_trailing_empty_split(spark):
    got = one_col(spark, ["a,b,,", "", ",", ",,a", "a"], drop_trailing_empty_split("v"))
    assert got == [["a", "b"], [""], [], ["", "", "a"], ["a"]]


def test_basket_record(spark):
    # Made-up records covering the awkward layouts.
    lines = ["c1:[a,b,a]", "c2:[a, b]", "c1:[a,c,]", "c3:[]", "c4 [a]", "c5:[a", "c6:[a]:[b]", "c,7:[x]",
             " c8 :[ y ]", "c9:[a]]", "c10:x[b]y", "c11:[,]"]
    got = one_col(spark, lines, basket_record("v"))
    as_tuples = [None if r is None else (r["customer"], r["products"]) for r in got]
    assert as_tuples == [
        ("c1", ["a", "b", "a"]), ("c2", ["a", " b"]), ("c1", ["a", "c"]), ("c3", [""]), None, None,
        ("c6", ["a"]), ("c,7", ["x"]), (" c8 ", [" y "]), ("c9", ["a]"]), ("c10", ["b"]), ("c11", [])]


def test_strip_one_cr(spark):
    assert one_col(spark, ["a\r", "a\r\r", "a", ""], strip_one_cr("v")) == ["a", "a\r", "a", ""]


def test_strict_casts(spark):
    vals = ["12", "12.0", "", "x", " 12", "1e5", "-3.5", ".5", "NaN", "99999999999"]
    assert one_col(spark, vals, strict_int("v")) == [12, None, None, None, None, None, None, None, None, None]
    assert one_col(spark, vals, strict_double("v")) == [12.0, 12.0, None, None, None, None, -3.5, 0.5, None,
                                                          99999999999.0]
    dates = ["2015-08-11", "2015-08-11 12:12:28", "2015-8-11", "n/a", "2015-02-30", "2015-08-11T10:00"]
    got = [None if d is None else d.isoformat() for d in one_col(spark, dates, strict_date("v"))]
    assert got == ["2015-08-11", "2015-08-11", None, None, None, None]


def test_plain_and_quoted_fields_against_csv_module(spark):
    # Made-up export lines with awkward quoting.
    lines = ['1,"Alpha, Beta",x', '2,"say ""hi""",y', "3,plain,z", '4,"unclosed,z', '5,"a"b,z', ",,",
             '6,"",q', '7,mid"quote,r', '"8",x,"9, 10"']
    got = one_col(spark, lines, quoted_fields("v"))
    expect = []
    for line in lines:
        if line.startswith('4,') or line.startswith('5,'):
            expect.append(None)
        else:
            expect.append(next(csv.reader(io.StringIO(line))))
    assert got == expect
    assert one_col(spark, lines[:1], plain_fields("v")) == [["1", '"Alpha', ' Beta"', "x"]]


def test_read_delimited_from_text_files(spark, scratch):
    import os

    path = os.path.join(scratch, "export.csv")
    # Made-up export rows: header twice, a short row, a quoted comma and a CRLF ending.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('a,b,c\n1,x,y\n2,"p,q",r\na,b,c\n3,only\n4,u,v\r\n')
    from lineworks.sources.files import read_delimited

    plain = sorted(tuple(r) for r in read_delimited(spark, path, ["a", "b", "c"]).collect())
    assert plain == [("1", "x", "y"), ("4", "u", "v")]
    quoted = sorted(tuple(r) for r in read_delimited(spark, path, ["a", "b", "c"], quoted=True).collect())
    assert quoted == [("1", "x", "y"), ("2", "p,q", "r"), ("4", "u", "v")]


def test_sources_round_trip(spark, scratch):
    import os

    from lineworks.sources import files

    # Made-up text files; one name needs URL decoding.
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a b+c.txt"), "w", encoding="utf-8") as fh:
        fh.write("the cat\nA0001,x,y\n")
    with open(os.path.join(folder, "plain.txt"), "w", encoding="utf-8") as fh:
        fh.write("nokey\n")
    docs = sorted(tuple(r) for r in files.read_documents(spark, folder).collect())
    assert docs == [("a b+c.txt", "A0001,x,y"), ("a b+c.txt", "the cat"), ("plain.txt", "nokey")]
    kv = sorted(tuple(r) for r in files.read_key_value(spark, folder).collect())
    assert kv == [("A0001", "x,y"), ("nokey", ""), ("the cat", "")]
    out = os.path.join(scratch, "kv")
    files.write_key_value(files.read_key_value(spark, folder), out, "key", "value")
    back = sorted(tuple(r) for r in files.read_key_value(spark, out, sep="\t").collect())
    assert back == kv
    files.write_lines(files.read_lines(spark, folder), os.path.join(scratch, "lines"))
    assert files.read_lines(spark, os.path.join(scratch, "lines")).count() == 3
