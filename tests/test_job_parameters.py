"""Jobs follow the start date, workbook name and mining units that a caller chooses."""

from datetime import date

from podrisk.plans import firm, valuation


def test_start_date_and_workbook_name(spark, sf0001):
    start = date(2024, 8, 1)
    every = valuation.filter_start_date(spark, sf0001).collect()
    later = valuation.filter_start_date(spark, sf0001, start).collect()
    assert sorted(later) == sorted(r for r in every if r.file_date >= start)
    assert 0 < len(later) < len(every)
    assert valuation.discover_sheet_files(spark, sf0001, "No such report - 02082024.xlsx").count() == 0


def test_mining_units(spark, sf0001):
    rows = firm.passive_beta_delta(spark, sf0001, mining_units=10).collect()
    assert rows
    assert all(abs(r.value - r.passive_beta - 10 * r.btc_price) < 1e-3 for r in rows)
