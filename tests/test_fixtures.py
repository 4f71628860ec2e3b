"""Hand-derived small cases for tokens, integers, readings and text layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.operators import integers as ints
from tally.operators import raw_readings as raw
from tally.operators import text
from tally.sources.storage import fresh_dir
from tally.sources.text import read_counts, read_profiles, write_key_values, write_profiles

LINES = ["b a  b", "", "\tB a, b ", "山 山", None]


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")


def test_token_sort_and_frequency_order(spark):
    df = lines(spark, LINES)
    assert [r["word"] for r in text.sort_tokens(df, row_id="line_id").collect()] == ["B", "a", "a,", "b", "b", "b", "山", "山"]
    ranked = text.sort_by_count(text.word_count(df), fresh_dir(spark, "rank"))
    got = [(r["n"], r["word"]) for r in ranked.orderBy("position").collect()]
    assert got == [(1, "B"), (1, "a"), (1, "a,"), (2, "山"), (3, "b")]
    assert [r["position"] for r in ranked.orderBy("position").collect()] == [1, 2, 3, 4, 5]


def test_unusual_spaces_stay_inside_tokens(spark):
    df = lines(spark, ["x\u000by　z", "p q r\fs"])
    got = sorted(r["word"] for r in text.words(df).collect())
    assert got == ["p q", "r", "s", "x\u000by　z"]


@pytest.mark.parametrize(
    "line,total,mean,maximum,ordered",
    [
        ("10 2 +2 -5", 9, 2, 10, [-5, 2, 2, 10]),
        ("-3 -4", -7, -3, -3, [-4, -3]),
        ("2147483647 2147483647", 4294967294, 2147483647, 2147483647, [2147483647, 2147483647]),
    ],
)
def test_integer_aggregates(spark, line, total, mean, maximum, ordered):
    values = ints.valid_values(lines(spark, [line]))
    assert ints.total(values).first()["total"] == total
    assert ints.total_or_zero(values).first()["total"] == total
    assert ints.integer_mean(values).first()["mean"] == mean
    assert ints.maximum(values).first()["maximum"] == maximum
    toks = ints.integer_tokens(lines(spark, [line]))
    ranked = ints.sort_values(toks.where("valid"), fresh_dir(spark, "ints"), F.xxhash64("line_id", "pos"))
    assert [r["value"] for r in ranked.orderBy("position").collect()] == ordered


def test_no_tokens(spark):
    values = ints.valid_values(lines(spark, ["", None, " \t "]))
    assert ints.total(values).count() == 0
    assert ints.total_or_zero(values).first()["total"] == 0
    assert ints.integer_mean(values).count() == 0
    assert ints.maximum(values).count() == 0


def test_invalid_tokens_are_flagged(spark):
    bad = ["1.5", "abc", "2147483648", "-2147483649", "+", "１２", "٣", "0x1F", "1e3"]
    toks = ints.integer_tokens(lines(spark, [" ".join(bad) + " 007 +2 -2147483648"]))
    got = {r["token"]: (r["valid"], r["value"]) for r in toks.collect()}
    for b in bad:
        assert got[b] == (False, None)
    assert got["007"] == (True, 7) and got["+2"] == (True, 2) and got["-2147483648"] == (True, -2147483648)


# Made-up CSV lines in the raw readings layout, including a header and a short line.
CSV = [
    "day,station,measure,00,01,02,03,04,05",
    "2024/01/01,North,PM2.5,12#,3.5,-2,NR,,007",
    "2024/01/02, North , PM2.5 ,35x, 7 ,9,,,\r",
    "2024/01/02,North,PM10,1,2,3,4,5,6",
    "2024/01/02,South,PM2.5,1,2,3,4,5,6",
    "short",
]


def raw_lines(spark):
    return spark.createDataFrame([(i, "f.csv", i + 1, v) for i, v in enumerate(CSV)], "line_id long, file_name string, line_no int, line string")


def test_extract_cleans_cells(spark):
    ext = raw.extract(raw_lines(spark), "North", "PM2.5").orderBy("line_id").collect()
    assert [(r["day"], r["station"], list(r["cells"])) for r in ext] == [
        ("2024/01/01", "North", ["12", "5", "2", "NR", "", "007"]),
        ("2024/01/02", " North ", ["35", "7", "9"]),
    ]
    texts = raw.extract(raw_lines(spark), "North", "PM2.5").select(raw.extract_text(F.col("day"), F.col("station"), F.col("cells")).alias("t"))
    assert "\t2024/01/01,North,12,5,2,NR,,007," in [r["t"] for r in texts.collect()]
    prof = raw.extract_profiles(raw_lines(spark), "North", "PM2.5", width=6).orderBy("line_id").collect()
    assert [list(r["features"]) for r in prof] == [[12, 5, 2, 0, 0, 7], [35, 7, 9, 0, 0, 0]]


def test_rejections(spark):
    parsed = raw.parse(raw_lines(spark)).select("line_id", "reason").orderBy("line_id").collect()
    assert [r["reason"] for r in parsed] == ["header", None, None, None, None, "short"]
    bad = spark.createDataFrame([(0, "x", 1, "2021/02/30,A,B,1"), (1, "x", 2, "﻿day,a,b,c"), (2, "x", 3, ",,,")],
                                "line_id long, file_name string, line_no int, line string")
    assert [r["reason"] for r in raw.parse(bad).orderBy("line_id").collect()] == ["bad_day", "header", "short"]


def test_count_text_round_trip_keeps_odd_characters(spark):
    df = lines(spark, ["a b c　d e\u000bf g b"])
    counts = text.word_count(df)
    out = fresh_dir(spark, "counts")
    write_key_values(counts, out, "word", "n")
    assert sorted(read_counts(spark, out).collect()) == sorted(counts.collect())


def test_profile_text_round_trip(spark):
    df = spark.createDataFrame([(17, [4, None, 11]), (18, []), (19, [None])], "profile_id long, features array<int>")
    out = fresh_dir(spark, "profiles")
    write_profiles(df, out)
    got = sorted((r["id"], list(r["features"])) for r in read_profiles(spark, out).collect())
    assert got == [("17", [4, None, 11]), ("18", []), ("19", [None])]


def test_writer_refuses_existing_folder(spark):
    out = fresh_dir(spark, "once")
    df = lines(spark, ["a"])
    write_key_values(text.word_count(df), out, "word", "n")
    with pytest.raises(Exception):
        write_key_values(text.word_count(df), out, "word", "n")


def test_text_file_readers(spark):
    from tally.sources.readings import read_readings
    from tally.sources.text import read_clustered, read_integers, write_lines

    ints_dir = fresh_dir(spark, "ints-text")
    write_lines(lines(spark, ["10 2 +2 -5", "", "1.5 abc"]).where(F.col("line").isNotNull()), "line", ints_dir)
    got = sorted((r["token"], r["valid"], r["value"]) for r in read_integers(spark, ints_dir).collect())
    assert got == sorted([("10", True, 10), ("2", True, 2), ("+2", True, 2), ("-5", True, -5), ("1.5", False, None), ("abc", False, None)])

    csv_dir = fresh_dir(spark, "csv-text")
    write_lines(lines(spark, CSV), "line", csv_dir)
    rows = {(r["day"], r["station"], r["measure"]): list(r["cells"]) for r in read_readings(spark, csv_dir).collect()}
    assert rows[("2024/01/01", "North", "PM2.5")] == ["12#", "3.5", "-2", "NR", "", "007"]
    assert rows[("2024/01/02", " North ", " PM2.5 ")] == ["35x", " 7 ", "9"]
    assert rows[("short", None, None)] == []

    # Made-up saved line whose centroids are listed in descending cluster order.
    saved = fresh_dir(spark, "clustered-text")
    write_lines(lines(spark, ["t,29,31,;t,20,20,;t,11,11,;t,6,6,;3\tg,29,,"]), "line", saved)
    rec = read_clustered(spark, saved, centroid_order="descending").first()
    assert rec["cluster"] == 3 and rec["day"] == "g" and list(rec["features"]) == [29, None]
    assert [(m["cluster"], list(m["centroid"])) for m in rec["model"]] == [(3, [29, 31]), (2, [20, 20]), (1, [11, 11]), (0, [6, 6])]
