import json

from pyspark.sql import functions as F

from ledgerlake.sources import pages as pg

# Made-up vendor page: revenue 150 in Q2 2023 and 100 in Q1 2023.
PAGE = json.dumps(
    {
        "nodes": [
            {"type": "skip"},
            {
                "type": "data",
                "data": [
                    {"financialData": 1},
                    {"fiscalYear": 2, "fiscalQuarter": 3, "datekey": 4, "revenue": 5},
                    [6, 6],
                    [7, 8],
                    [9, 10],
                    [11, 12],
                    "2023",
                    "Q2",
                    "Q1",
                    "2023-06-30",
                    "2023-03-31",
                    150.0,
                    100.0,
                    {"id": 14, "title": 15},
                    "revenue",
                    "Revenue",
                ],
            },
        ]
    }
)


def pages_df(spark, payloads, mode="quarterly"):
    rows = [(f"S{i}", "income", mode, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "symbol string, statement_type string, mode string, payload string").withColumn(
        "landed_at", F.lit("2026-06-01 00:00:00").cast("timestamp")
    )


def decode(spark, payloads):
    out = pg.statement_pages_decode(pages_df(spark, payloads)).collect()
    return sorted((r.symbol, r.item, r.header, r.value) for r in out)


def page(data, extra_nodes=()):
    return json.dumps({"nodes": list(extra_nodes) + [{"type": "data", "data": data}]})


def test_statement_page_example(spark):
    assert decode(spark, [PAGE]) == [("S0", "Revenue", "Q1_2023", 100.0), ("S0", "Revenue", "Q2_2023", 150.0)]


def test_pages_of_one_file_are_decoded_by_many_tasks(spark):
    pages = pages_df(spark, [PAGE] * 64).coalesce(1)
    for decoded in (pg.statement_pages_decode(pages), pg.ratio_pages_decode(pages).select("symbol")):
        assert decoded.count() == 128
    tasks = [r.n for r in pg.statement_pages_decode(pages).groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()]
    assert len(tasks) >= 8 and max(tasks) <= 32


def test_ratio_page_example(spark):
    out = pg.ratio_pages_decode(pages_df(spark, [PAGE])).collect()
    assert sorted((r.item, r.header, str(r.period_date), r.value) for r in out) == [
        ("Revenue", "Q1_2023", "2023-03-31", 100.0),
        ("Revenue", "Q2_2023", "2023-06-30", 150.0),
    ]


def test_bad_payloads_give_nothing_and_do_not_stop_others(spark):
    # Made-up malformed payloads: invalid, truncated, empty, null node, no financial data.
    bad = ["not json", PAGE[:40], "{}", json.dumps({"nodes": [None]}), json.dumps({"nodes": [{"type": "data", "data": []}]}), None]
    got = decode(spark, bad + [PAGE])
    assert got == [("S6", "Revenue", "Q1_2023", 100.0), ("S6", "Revenue", "Q2_2023", 150.0)]


def test_pointer_edge_cases(spark):
    # Negative and out-of-range pointers read as missing; a list-wrapped value is its first element;
    # '-' and NULL values are skipped; a TTM-titled item is skipped.
    data = [
        {"financialData": 1},
        {"fiscalYear": 2, "fiscalQuarter": 3, "a": 4, "b": 5, "t": 6},
        [7, 7, 7, 7],
        [8, 9, 10, 11],
        [-1, 99, 12, 13],
        [14, 15, 16, 17],
        [12, 12, 12, 12],
        "2024",
        "Q1",
        "Q2",
        "Q3",
        "Q4",
        [42.0],
        "-",
        None,
        "7.5",
        3,
        {"id": 21, "title": 22},
        {"id": 23, "title": 24},
        {"id": 25, "title": 26},
        0,
        "a",
        "Alpha",
        "b",
        "Beta",
        "t",
        "Revenue TTM",
    ]
    got = decode(spark, [page(data)])
    assert got == [
        ("S0", "Alpha", "Q3_2024", 42.0),
        ("S0", "Beta", "Q2_2024", 7.5),
        ("S0", "Beta", "Q3_2024", 3.0),
    ]


def test_column_header_form_and_lone_quarter(spark):
    columns = [
        {"financialData": 1, "column": 2},
        {"x": 4},
        {"columns": 3},
        [5, 6],
        [7, 8],
        {"t": "FY 2024"},
        {"t": "FY 2023"},
        10.0,
        20.0,
        {"id": 10, "title": 11},
        "x",
        "Net Income",
    ]
    lone = [
        {"financialData": 1},
        {"fiscalYear": 2, "fiscalQuarter": 3, "x": 4},
        [5, 6],
        [7],
        [8, 9],
        "2024",
        "2023",
        "FY",
        1.0,
        2.0,
        {"id": 11, "title": 12},
        "x",
        "Net Income",
    ]
    got = decode(spark, [page(columns), page(lone)])
    assert got == [
        ("S0", "Net Income", "FY_2023", 20.0),
        ("S0", "Net Income", "FY_2024", 10.0),
        ("S1", "Net Income", "FY_2023", 2.0),
        ("S1", "Net Income", "FY_2024", 1.0),
    ]


def test_ratio_contiguous_layout_and_current_column(spark):
    data = [
        {"financialData": 1},
        {"datekey": 2, "pe": 5, "ttm": 9},
        [3, 4, 8],
        "Current",
        "2024-03-31",
        0,
        1.5,
        "n/a",
        "2023-12-31",
        [10, 10, 10],
        2.0,
        {"id": 13, "title": 14},
        {"id": 15, "title": 16},
        "pe",
        "PE Ratio",
        "ttm",
        "Last 12 Months",
    ]
    out = pg.ratio_pages_decode(pages_df(spark, [page(data)])).collect()
    assert sorted((r.item, r.header, r.value) for r in out) == [("PE Ratio", "Q1_2024", 1.5)]


def test_profile_currency(spark):
    rows = [
        ("AAA", "2026-06-01 00:00:00", json.dumps({"nodes": [{"type": "data", "data": [{"symbol": 1, "currency": 2}, "AAA", " eur"]}]})),
        ("AAA", "2026-06-02 00:00:00", "broken"),
        ("BBB", "2026-06-01 00:00:00", json.dumps({"nodes": [{"type": "data", "data": [{"symbol": 1, "currency": 9}, "BBB"]}]})),
    ]
    df = spark.createDataFrame(rows, "symbol string, landed_at string, payload string").withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    got = {r.symbol: r.currency for r in pg.profile_currency_decode(df).collect()}
    assert got == {"AAA": "EUR", "BBB": None}


def test_quarantine_reasons(spark):
    pages = pages_df(spark, [None, "nope", json.dumps({"nodes": [{"type": "data", "data": [{"x": 1}]}]}), PAGE])
    screener = spark.createDataFrame([("A", 1, "[1,2]"), ("B", 1, '{"a": 1}')], "symbol string, batch int, payload string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    empty_profiles = pages.limit(0).select("symbol", "landed_at", "payload")
    got = pg.payload_quarantine(pages, pages.select("symbol", "landed_at", "payload"), empty_profiles, screener).collect()
    reasons = sorted((r.source, r.symbol, r.reason) for r in got)
    assert reasons == [
        ("ratio_pages", "S0", "null"),
        ("ratio_pages", "S1", "invalid json"),
        ("ratio_pages", "S2", "no data node"),
        ("screener_batches", "A", "invalid json"),
        ("statement_pages", "S0", "null"),
        ("statement_pages", "S1", "invalid json"),
        ("statement_pages", "S2", "no data node"),
    ]
