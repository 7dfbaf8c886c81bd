"""Reading per-sheet exports: header mapping, blanks, lineage, load report.

All sheet contents are made up for the test.
"""

import os
import tempfile

import pytest

from segwise.plans.jobs import segment_sheet_files
from segwise.sources.sheets import (
    NoSourceLoadedError,
    RepeatedHeaderError,
    conform_columns,
    load_sources,
    read_sheet,
    read_sheets,
    scan_sources,
)

SPRING = "Email,姓名,手機,訂單時間,實際付款金額,付款狀態,付款方式\n" \
         "a@x.test,Ann,0900000001,2024-01-10 10:00:00,1000,已付款,信用卡\n" \
         "b@x.test,,,2024-01-11 09:00:00,500,已付款,信用卡\n" \
         "c@x.test,\"Cy, Jr\",0900000003,2024-01-12 09:00:00,0,已付款,現場付款\n"
# Reordered columns, no phone header, one extra header, a note with a line break.
SUMMER = "訂單時間,實際付款金額,付款狀態,付款方式,備註,Email,姓名\n" \
         "2024-03-01 09:00:00,1200,已付款,信用卡,\"two\nlines\",a@x.test,Ann\n" \
         "unknown,600,已付款,信用卡,,b@x.test,Bo\n"
HEADER_ONLY = "Email,姓名,訂單時間,實際付款金額,付款狀態,付款方式\n"
REPEATED = "Email,姓名,備註,備註\nx@x.test,X,a,b\n"


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="segwise-sheets-")
    for name, text in [("spring.csv", SPRING), ("summer.csv", SUMMER), ("header_only.csv", HEADER_ONLY),
                       ("repeated.csv", REPEATED), ("empty.csv", "")]:
        with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return d


def test_headers_blanks_and_lineage(spark, folder):
    frames = scan_sources(spark, {" <spring> ": f"{folder}/spring.csv", "summer": f"{folder}/summer.csv"})
    spring = {r.source_row: r for r in frames[" <spring> "].collect()}
    assert sorted(spring) == [2, 3, 4]
    assert spring[3].name == "" and spring[3].phone == ""
    assert spring[4].name == "Cy, Jr"
    assert {r.source for r in spring.values()} == {"spring"}
    summer = {r.source_row: r for r in frames["summer"].collect()}
    assert summer[2].note == "two\nlines" and summer[2].email == "a@x.test"
    assert "phone" not in frames["summer"].columns


def test_repeated_header_rejected(spark, folder):
    with pytest.raises(RepeatedHeaderError):
        read_sheet(spark, f"{folder}/repeated.csv")


def test_load_report(spark, folder):
    combined, report = load_sources(spark, {
        "spring": f"{folder}/spring.csv",
        "summer": f"{folder}/summer.csv",
        "header_only": f"{folder}/header_only.csv",
        "empty": f"{folder}/empty.csv",
        "missing": f"{folder}/does_not_exist.csv",
    })
    got = {r.source: (r.status, r.rows) for r in report.collect()}
    assert got == {
        "spring": ("loaded", 3), "summer": ("loaded", 2), "header_only": ("loaded", 0),
        "empty": ("empty", 0), "missing": ("unreadable", 0),
    }
    assert combined.count() == 5
    assert combined.where("source = 'summer'").select("phone").distinct().collect()[0].phone is None


def test_nothing_loads(spark, folder):
    with pytest.raises(NoSourceLoadedError):
        load_sources(spark, {"missing": f"{folder}/nope.csv"})


def test_conform_columns(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    out = conform_columns(df, {"y": "why", "z": "zed", "x": "ex"})
    assert out.columns == ["why", "zed", "ex"]
    assert out.collect()[0] == ("b", "", "a")


def test_row_numbers_continue_across_files(spark):
    # A made-up sheet exported in two parts; numbering follows file order.
    d = tempfile.mkdtemp(prefix="segwise-parts-")
    header = "Email,姓名,訂單時間,實際付款金額,付款狀態,付款方式\n"
    with open(os.path.join(d, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "".join(f"a{i}@x.test,A{i},2024-01-01 10:00:00,{i},已付款,信用卡\n" for i in range(3)))
    with open(os.path.join(d, "part-2.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "".join(f"b{i}@x.test,B{i},2024-01-02 10:00:00,{i},已付款,信用卡\n" for i in range(2)))
    rows = scan_sources(spark, {"w": d})["w"].select("email", "source_row").collect()
    assert sorted((r.source_row, r.email) for r in rows) == [
        (2, "a0@x.test"), (3, "a1@x.test"), (4, "a2@x.test"), (5, "b0@x.test"), (6, "b1@x.test"),
    ]


def write_files(folder, **texts):
    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write(text)


def test_files_of_one_sheet_differ_in_column_order(spark, tmp_path):
    write_files(
        f"{tmp_path}/split",
        a="Email,姓名,訂單時間,實際付款金額,付款狀態,付款方式,備註,備註\na@x.test,Ann,2024-01-01 10:00:00,100,已付款,信用卡,x,y\n",
        b="付款方式,付款狀態,實際付款金額,訂單時間,手機,姓名,Email,email\n信用卡,已付款,50,2024-02-01 10:00:00,0911111111, Bo ,b@x.test,own\n"
          "信用卡,已付款,60,2024-03-01 10:00:00,,\"A \"\"n\"\"\n, n\",A@x.test,\n",
    )
    write_files(f"{tmp_path}/whole", a="Email,姓名,訂單時間,實際付款金額,付款狀態,付款方式\nc@x.test,Cy,,7,已付款,信用卡\n")
    write_files(f"{tmp_path}/none", a="")
    sheets = {" <split> ": f"{tmp_path}/split", "whole": f"{tmp_path}/wh*/*.csv", "none": f"{tmp_path}/none", "gone": f"{tmp_path}/gone"}
    rows, report = read_sheets(spark, sheets)
    got = [tuple(r) for r in rows.select("sheet", "row_num", "email", "name", "phone", "amount", "note").orderBy("sheet", "row_num").collect()]
    assert got == [
        (" <split> ", 2, "a@x.test", "Ann", "", "100", "y"), (" <split> ", 3, "b@x.test", " Bo ", "0911111111", "50", ""),
        (" <split> ", 4, "A@x.test", 'A "n"\n, n', "", "60", ""), ("whole", 2, "c@x.test", "Cy", None, "7", None),
    ]
    assert {tuple(r) for r in report.collect()} == {(" <split> ", "loaded", 3), ("whole", "loaded", 1), ("none", "empty", 0), ("gone", "unreadable", 0)}

    scores = {r.email: (r.name, r.phone, r.monetary, r.times) for r in segment_sheet_files(spark, sheets).collect()}
    assert scores == {"a@x.test": ('A "n"\n, n', "", 160.0, 2), "b@x.test": (" Bo ", "0911111111", 50.0, 1), "c@x.test": ("Cy", "", 7.0, 1)}
    with pytest.raises(NoSourceLoadedError):
        segment_sheet_files(spark, {"none": f"{tmp_path}/none", "gone": f"{tmp_path}/gone"})


def test_parquet_sheets_are_numbered_over_files(spark, tmp_path):
    for name, rows in (("a", [("a@x", "1"), ("b@x", None)]), ("b", [("c@x", "3")])):
        spark.createDataFrame(rows, "Email string, `實際付款金額` string").coalesce(1).write.parquet(f"{tmp_path}/{name}")
    rows, _ = read_sheets(spark, {"s": f"{tmp_path}/*/part-*"}, "parquet")
    assert sorted(map(tuple, rows.collect())) == [("s", 2, "a@x", "1"), ("s", 3, "b@x", ""), ("s", 4, "c@x", "3")]
