"""CSV exports: line parsing against a brute-force parser, and the one-file export round trip."""

from __future__ import annotations

import os
from collections import Counter
from emlak.sources.csv_lines import parse_lines, parsed_rows, quarantine

INT_FIELDS = ("m2", "fiyat", "binaYasi")
FIELDS = ("_id", "m2", "oda", "il", "ilce", "fiyat", "binaYasi", "metreKare")


def split_line(line: str):
    """Character-by-character reading of one line; None when a quote is unclosed or misplaced."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            if j == n:
                return fields
            i = j + 1


def is_int32(text: str) -> bool:
    body = text[1:] if text[:1] in "+-" else text
    return body != "" and all("0" <= c <= "9" for c in body) and -(2**31) <= int(text) < 2**31


def brute_force(lines):
    """Expected (good rows, malformed keys) from the export rules, computed in plain Python."""
    headers = {}
    for f, no, line in lines:
        if no == 1:
            headers[f] = [h or None for h in split_line(line.lstrip("﻿"))]
    good, bad = [], set()
    for f, no, line in lines:
        if no == 1 or line == "":
            continue
        header = headers.get(f)
        parts = split_line(line)
        if header is None or parts is None or len(parts) != len(header):
            bad.add((f, no))
            continue
        values = {h: (p if p != "" else None) for h, p in zip(header, parts)}
        row = {k: values.get(k) for k in FIELDS}
        if any(row[k] is not None and not is_int32(row[k]) for k in INT_FIELDS):
            bad.add((f, no))
            continue
        for k in INT_FIELDS:
            row[k] = None if row[k] is None else int(row[k])
        good.append((f, no, *[row[k] for k in FIELDS]))
    return sorted(good), bad


# Made up for the test: two export files with reordered columns, a byte-order mark and broken lines.
HEADER_A = "_id,m2,oda,il,ilce,fiyat,binaYasi,metreKare"
HEADER_B = "﻿_id,il,ilce,oda,m2,fiyat,metreKare,binaYasi"
LINES = [
    ("a.csv", 1, HEADER_A),
    ("a.csv", 2, "id1,120,3+1,Ankara,Mamak,250000,5,120 m2"),
    ("a.csv", 3, 'id2,95,"2+1",Ankara,"Mamak, Merkez",300000,7,"1.250"'),
    ("a.csv", 4, 'id3,80,2+1,Ankara,"Çok ""güzel"" ev",1,2,'),
    ("a.csv", 5, ""),
    ("a.csv", 6, 'id4,70,2+1,"Ankara,Mamak,1,2,3'),
    ("a.csv", 7, "id5,70,2+1,Ankara,Mamak,1,2"),
    ("a.csv", 8, "id6,70,2+1,Ankara,Mamak,1,2,3,x"),
    ("a.csv", 9, "id7,7O,2+1,Ankara,Mamak,1,2,3"),
    ("a.csv", 10, "id8,70,2+1,Ankara,Mamak,3000000000,2,3"),
    ("a.csv", 11, 'id9,70,2+1,Ank"ara,Mamak,1,2,3'),
    ("a.csv", 12, 'id10,70,2+1,"Ankara"x,Mamak,1,2,3'),
    ("a.csv", 13, ",,,,,,,"),
    ("a.csv", 14, "id11,+70,\t2+1 , Ankara ,Mamak,-1,0, 95"),
    ("b.csv", 1, HEADER_B),
    ("b.csv", 2, "id12,Sivas,Merkez,4+1,150,400000,150,8"),
    ("b.csv", 3, 'id13,Sivas,"Merkez",4+1,150,400000,"150",'),
    ("b.csv", 4, "id1,120,3+1,Ankara,Mamak,250000,5,120 m2"),
    ("c.csv", 2, "id14,1,2+1,x,y,1,1,1"),
]


def test_parse_lines_matches_brute_force(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    parsed = parse_lines(lines)
    got = sorted(tuple(r) for r in parsed_rows(parsed).collect())
    want, bad = brute_force(LINES)
    assert got == want
    assert {(r.file_name, r.line_no) for r in quarantine(parsed).collect()} == bad


def test_parse_real_export_sample_matches_brute_force(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "listing_csv_lines.parquet"))
    rows = [tuple(r) for r in lines.collect()]
    parsed = parse_lines(lines)
    got = sorted(tuple(r) for r in parsed_rows(parsed).collect())
    want, bad = brute_force(rows)
    assert got == want
    assert {(r.file_name, r.line_no) for r in quarantine(parsed).collect()} == bad


# Made up for the test: text that a CSV writer must quote or keep byte for byte.
AWKWARD = [
    (100, "2+1", "ankara", "mamak", 250000),
    (90, "\t3+1", "a, b", 'say "hi"', 1),
    (80, "", " lead", "trail ", 0),
    (70, "4+1 ", "line\nbreak", "x", -5),
    (60, "Stüdyo", "i̇zmir", "çiğli", 2000000),
]
