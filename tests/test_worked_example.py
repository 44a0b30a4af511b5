"""Small exports and workbooks, made up for the test, with every figure worked out by hand."""

from datetime import date, datetime

import pytest

from podrisk.config import DEFAULT
from podrisk.plans import firm, valuation

PODS = [(p, "desk") for p in ("PodA", "PodB", "PodC", "PodD")] + [("Principal", "principal")]

# pod, underlier, strategy, ticker, Delta, Gamma, Vega, price of each line, by day of August 2024.
EXPORTS = {
    2: [
        ("PodA", "BTC", "Core", None, 111, 0, 0, 0),
        ("PodA", "BTC", "Core", "BTC", 100, 0, 0, 60000),
        ("PodA", "BTC", "Core", "BTC", 999, 0, 0, 60000),
        ("PodA", "BTC", "Options ", None, 20, 2, 3, 0),
        ("PodA", "BTC", "Options ", "BTC-C-70000", 20, 2, 3, 900),
        ("PodA", "ETH", "RelativeValue", "ETH", -30, 0, 0, 3000),
        ("PodA", "AVAX", "Core", "AVAX", 10, 0, 0, 25),
        ("PodA", "BGCI", "Core", "BGCI", 500, 0, 0, 1),
        ("PodB", "SOL", "Core", "SOL", 40, 0, 0, 150),
        ("PodB", "SOL", "RelativeValue", "SOL", -40, 0, 0, 150),
        ("PodX", "BTC", "Core", "BTC", 777, 0, 0, 60000),
        ("Principal", "BTC", "Core", None, 1000, 0, 0, 0),
        ("Principal", "BTC", "Core", "BTC", 900, 0, 0, 60000),
        ("Principal", "BTC", "ETF ", None, 200, 0, 0, 0),
        ("Principal", "ETH", "Options ", None, 50, 5, 7, 0),
        ("Principal", "SOL", "Locked", None, 60, 0, 0, 0),
        ("Principal", "FTX_SOL", "Locked", None, 70, 0, 0, 0),
        ("Principal", "LINK", "SpecialSits", "LINK", 15, 0, 0, 12),
    ],
    # A path twice, first without a Delta.
    3: [("PodA", "BTC", "Core", "BTC", None, None, None, None), ("PodA", "BTC", "Core", "BTC", 5, 0, 0, 1)],
    # A position with Greeks but no Delta.
    4: [("PodA", "BTC", "Core", "BTC", None, 2, 3, 1)],
    # A subtotal without the usual space at its end.
    5: [("PodA", "BTC", "Options", None, 20, 0, 0, 0)],
    # An alt with a space in its name.
    6: [("PodA", "WRAPPED X", "Core", "WRAPPED X", 7, 0, 0, 1)],
    # A position of the principal without its subtotal.
    7: [("Principal", "BTC", "Core", "BTC", 9, 0, 0, 61000)],
}

# Ticker, market value and reference price of each row, by day of August 2024.
SHEETS = {
    2: [
        ("BTC", 5000, 61000), ("BTC_PB", 300, None), ("Total BTC", 5300, None), ("ETH", 2000, 3000),
        ("ETH_PB", 100, None), ("Total ETH", 2100, None), ("SOL", 400, 150), ("SOL_PB", 50, None),
        ("AVAX", 80, 25), ("Total Other Layer 1s", 530, None), ("UNI", 20, 7), ("UNI", 999, 7),
        ("DOT_PB", 5, None), ("Total DeFi", 1024, None), ("Total Other Digital Assets", 1554, None),
        ("USD", 9999, 1),
    ],
    # A major's total inside the section of alts.
    3: [("Total ETH", 1, None), ("Total SOL", 30, None), ("UNI", 4, 7), ("Total Other Digital Assets", 1, None)],
    # A member without a value.
    4: [("Total ETH", 1, None), ("UNI", 4, 7), ("DOT", None, 7), ("Total Other Digital Assets", 1, None)],
    # No start marker; the stop before the start; no stop marker.
    5: [("UNI", 4, 7), ("Total Other Digital Assets", 1, None)],
    6: [("UNI", 4, 7), ("Total Other Digital Assets", 1, None), ("AVAX", 8, 1), ("Total ETH", 1, None)],
    7: [("Total ETH", 1, None), ("UNI", 4, 7), ("AVAX", 8, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    lines = [
        (f"risk/Risk Export {day:02d}082024.csv", day, datetime(2024, 8, day, 20), n, pod, "Crypto", *keys,
         *(None if x is None else float(x) for x in (delta, gamma, vega, price)))
        for day, rows in EXPORTS.items() for n, (pod, *keys, delta, gamma, vega, price) in enumerate(rows, 3)
    ]
    cells = "cells array<struct<header: string, value: double>>"
    tables = {
        "risk_lines": (lines, "export_path string, delivery_id long, received_at timestamp, row_no long, pod string, "
                              "book string, underlier string, strategy string, ticker string, delta double, "
                              "gamma double, vega double, price double"),
        "desk_pods": (PODS, "pod string, kind string"),
        "archive_files": ([
            (day, f"archive/2024/08/{day:02d}/frontpages/Valuation - (Fund) - {day:02d}082024.xlsx", 1,
             datetime(2024, 8, day, 22)) for day in SHEETS
        ], "file_id long, path string, bytes long, modified_at timestamp"),
        "sheet_lines": ([
            (day, n, ticker, [(DEFAULT.market_value_header, None if value is None else float(value)),
                              (DEFAULT.price_header, None if price is None else float(price))])
            for day, rows in SHEETS.items() for n, (ticker, value, price) in enumerate(rows)
        ], f"file_id long, row_no long, ticker string, {cells}"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


# Figures of 2 August that both reports share.
SHARED = {
    "PodA BTC Delta": 120, "PodA ETH Delta": -30, "PodA Alts Delta": 10, "PodA Delta": 100,
    "PodB SOL Core Delta": 40, "PodB SOL RelativeValue Delta": -40, "PodB SOL Delta": None, "PodB Delta": None,
    "Principal BTC Delta": 1200, "Principal ETH Delta": 50, "Principal SOL Delta": 130,
    "Principal Alts Delta": 15, "Principal Delta": 1395,
    "Principal BTC Spot Delta": 1200, "Principal ETH Spot Delta": 0, "Principal SOL Spot Delta": 0,
    "Principal Alts Spot Delta": 15,
    "BTC Price": 60000, "ETH Price": 0, "SOL Price": 0,
    "Fund BTC Total Delta": 1320, "Fund ETH Total Delta": 20, "Fund SOL Total Delta": 130, "Fund Alts Total Delta": 25,
}


@pytest.mark.parametrize(("job", "own", "later"), [
    (firm.daily_firm_report, {
        "Desk Delta": 100, "Desk ex-Alts Delta": 90, "Fund Total Gamma": 7, "Fund Total Vega": 10,
        "Liquid Ventures Delta": 85, "Passive Beta Delta": 16_470_455, "Fund Total Delta": 16_471_950,
    }, {(4, "PodA BTC Delta"): 0, (5, "PodA BTC Delta"): 20, (6, "PodA Alts Delta"): 7, (7, "BTC Price"): 61000}),
    (firm.daily_firm_report_compat, {
        "Desk Delta": 200, "Desk ex-Alts Delta": 190, "Fund Total Gamma": 0, "Fund Total Vega": 0,
        "Liquid Ventures Delta": 485, "Passive Beta Delta": 16_470_505, "Fund Total Delta": 16_472_100,
    }, {(4, "PodA BTC Delta"): 3, (5, "PodA BTC Delta"): 0, (6, "PodA Alts Delta"): 0, (7, "BTC Price"): 0}),
])
def test_firm_report(spark, folder, job, own, later):
    rows = job(spark, folder).collect()
    values = {(r.as_of, r.label): r.value for r in rows}
    assert len(values) == len(rows)
    day = date(2024, 8, 2)
    assert {label: values.get((day, label)) for label in SHARED | own} == SHARED | own
    later = {(3, "PodA BTC Delta"): 5} | later
    # A label left out stands for 0.
    assert {key: values.get((date(2024, 8, key[0]), key[1]), 0) for key in later} == later


@pytest.mark.parametrize(("job", "alts", "passive"), [
    (valuation.ticker_group_series, {2: 100, 3: 4, 4: 4, 5: 0, 6: 0, 7: 12}, 455),
    (valuation.ticker_group_series_compat, {2: 500, 3: 34, 4: None, 5: 0, 6: 0, 7: 12}, 505),
])
def test_group_series(spark, folder, job, alts, passive):
    rows = job(spark, folder).where(f"metric = '{DEFAULT.market_value_header}'").collect()
    values = {(r.as_of.day, r.group_name): r.value for r in rows}
    assert {day: values[day, "Alts"] for day in alts} == alts
    assert values[2, "Passive Beta"] == passive
