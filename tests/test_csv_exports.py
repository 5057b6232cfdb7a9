"""CSV export parsing, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from patrolbook.schema import HEADER_ALIASES, MISSING_TOKENS, RECORD_COLUMNS
from patrolbook.sources.csv_exports import parse_export_files, read_csv_folder
from tests.compare import assert_same_multiset
from tests.conftest import data_root


def _norm(name: str) -> str:
    x = re.sub(r"[\s/]+", "_", name.strip().lower())
    x = re.sub(r"[^a-z0-9_]", "", x)
    return HEADER_ALIASES.get(x, x)


def brute_force(rows):
    out = []
    for file_name, content in rows:
        if content.startswith("﻿"):
            content = content[1:]
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = [_norm(h) for h in records[0]]
        for rec in records[1:]:
            cells = dict(zip(header, rec))
            row = [file_name]
            for c in RECORD_COLUMNS:
                v = cells.get(c)
                row.append(None if v is None or v in MISSING_TOKENS else v)
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_export_files_match_csv_module(spark, folder_name):
    path = os.path.join(data_root(), folder_name, "export_files.parquet")
    table = pq.read_table(path, columns=["file_name", "content"]).to_pylist()
    expected = brute_force([(r["file_name"], r["content"]) for r in table])
    got = parse_export_files(spark.read.parquet(path))
    rows = [tuple(r) for r in got.collect()]
    assert_same_multiset(rows, expected, "exports")


# Made-up export text for the test: quoting, CRLF, a BOM, a reordered and
# an unknown column, an embedded line break and a blank line.
SAMPLE = ('﻿SeqID, Date Of Stop ,Sub Agency,Record Source,Description\r\n'
          's1,01/02/2020,"District 1, North","x","He said ""stop"""\r\n'
          '\r\n'
          's2,,N/A,y,"two\nlines"\r\n')


def test_quoting_and_headers(spark):
    df = spark.createDataFrame([("f.csv", SAMPLE)], "file_name string, content string")
    rows = {r["seqid"]: r for r in parse_export_files(df).collect()}
    assert set(rows) == {"s1", "s2"}
    assert rows["s1"]["subagency"] == "District 1, North"
    assert rows["s1"]["description"] == 'He said "stop"'
    assert rows["s1"]["date_of_stop"] == "01/02/2020"
    assert rows["s2"]["date_of_stop"] is None
    assert rows["s2"]["subagency"] is None
    assert rows["s2"]["description"] == "two\nlines"
    assert rows["s1"]["make"] is None


def test_duplicate_headers_fail(spark):
    df = spark.createDataFrame([("bad.csv", "Make,MAKE\nA,B\n")], "file_name string, content string")
    with pytest.raises(Exception, match="normalise alike"):
        parse_export_files(df).collect()


# Made-up lines for the test: quotes that don't open a cell, text after a
# closing quote, a short record, a lone carriage return and an open quote.
STRAY = ('seqid,make,model,color\n1,5" pipe,x"y"z,"a""b"c"d\n\n2,"p,q",\r3,,"",""""\n'
         '4,"line\n""two"" ",m,"never closed, to\nthe end')


def test_stray_quotes_are_plain_text(spark):
    df = spark.createDataFrame([("f.csv", STRAY)], "file_name string, content string")
    assert_same_multiset([tuple(r) for r in parse_export_files(df).collect()],
                         brute_force([("f.csv", STRAY)]), "stray quotes")


def test_folder_is_read_by_path(spark, tmp_path):
    (tmp_path / "one.csv").write_text("SeqID,Make\r\ns1,AUDI\r\n", encoding="utf-8-sig", newline="")
    (tmp_path / "two.csv").write_text("make , seqid,other\nFORD,s2,x\n", encoding="utf-8")
    got = {(r["seqid"], r["make"]) for r in read_csv_folder(spark, str(tmp_path)).collect()}
    assert got == {("s1", "AUDI"), ("s2", "FORD")}
    (tmp_path / "two.csv").write_text("make,seqid\nFORD,s2,x\n", encoding="utf-8")
    with pytest.raises(Exception, match="more cells"):
        read_csv_folder(spark, str(tmp_path)).count()


# Made-up cells for the test: quotes, separators and line breaks in every place.
PIECES = ['"', '""', ",", "\n", "\r\n", "\r", "a", "b c", '"x,y"', '"two\nlines"', "\n\n", '"q ""r"" s"', " "]


@pytest.mark.parametrize("range_bytes", ["40", "700", "128m"])
def test_large_files_are_cut_into_ranges(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    header = ",".join(RECORD_COLUMNS)
    texts = [f"{header}\n" + "".join(rng.choice(PIECES) for _ in range(rng.randrange(150))) for _ in range(25)]
    texts += ["\n\r\nseqid,make\n" + 's,"line\n' * 60 + '",x' + "\nt,u" * 30, "﻿seqid,make", "", '"seqid","ma\nke"\n1,2']
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text, encoding="utf-8", newline="")
    # The final line break belongs to no record; a cell that is still open there would hold it.
    files = spark.createDataFrame([(f"{i}.csv", re.sub(r"\n\Z", "", t)) for i, t in enumerate(texts)], "file_name string, content string")
    want = parse_export_files(files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    try:
        got = read_csv_folder(spark, str(tmp_path))
        rows = [(os.path.basename(r[0]), *r[1:]) for r in got.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_multiset(rows, [tuple(r) for r in want.collect()], "ranges")
