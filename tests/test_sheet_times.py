"""Order times in the spreadsheet's a.m./p.m. layout. All rows are made up for the test."""

from segwise.operators.orders import sheet_time_formats

SHEET_STYLE = ["2024/1/5 上午 9:05:00", "2024/02/29 下午 12:00:59"]
OTHER = ["2023/2/29 上午 9:05:00", "2024/1/5 下午 13:00:00", "2024/1/5 上午 0:00:00", "2024/1/5 上午 9:05:00\n",
         " 2024/1/5 上午 9:05:00", "2024/1/5 9:05:00", "", None]


def test_counts_per_source(spark):
    rows = [("a", 1, "x@x.test", t, "100", "已付款") for t in SHEET_STYLE + OTHER]
    rows += [("a", 1, "x@x.test", SHEET_STYLE[0], "100", "已取消"), (" <b>", 1, None, None, None, None)]
    raw = spark.createDataFrame(
        [(*r, "信用卡") for r in rows],
        "sheet string, row_num long, email string, order_time string, amount string, pay_status string, pay_method string",
    )
    got = {tuple(r) for r in sheet_time_formats(raw).collect()}
    assert got == {("a", 11, 3, 9, 2), ("b", 1, 0, 0, 0)}
