"""Causes of market moves and restated figures, worked out by hand."""

from __future__ import annotations

import datetime as dt

from quotehouse.operators.explain import market_move_attribution, restated_figures

D1, D2, D3, D5 = (dt.date(2024, 3, d) for d in (1, 2, 3, 5))


def test_moves_by_price_supply_and_membership(spark):
    rows = [("a", D1, 100.0, 10.0, ["x", "x", None]), ("a", D2, 180.0, 12.0, ["x", "y"]),
            ("b", D1, 50.0, None, None), ("b", D2, 40.0, 5.0, None),
            ("c", D1, 7.0, 1.0, ["x"]), ("d", D2, 9.0, 1.0, ["y"]), ("e", D2, 0.0, 1.0, ["x"]),
            ("a", D3, None, 12.0, ["x"]), ("a", D5, 5.0, 1.0, ["x"])]
    pit = spark.createDataFrame(rows, "coin_id string, snapshot_date date, market_cap double, "
                                      "circulating_supply double, categories array<string>")
    got = {(r.snapshot_date, r.scope, r.subject): tuple(round(v, 9) for v in r[3:])
           for r in market_move_attribution(pit, pit).select(
               "snapshot_date", "scope", "subject", "cap_before", "cap_after", "joined", "departed",
               "supply_effect", "price_effect").collect()}
    assert got == {
        (D2, "market", "market"): (157.0, 229.0, 9.0, 7.0, 20.0, 50.0),
        (D2, "category", "x"): (107.0, 180.0, 0.0, 7.0, 20.0, 60.0),
        (D2, "category", "y"): (0.0, 189.0, 189.0, 0.0, 0.0, 0.0),
        (D3, "market", "market"): (229.0, 0.0, 0.0, 229.0, 0.0, 0.0),
        (D3, "category", "x"): (180.0, 0.0, 0.0, 180.0, 0.0, 0.0),
        (D3, "category", "y"): (189.0, 0.0, 0.0, 189.0, 0.0, 0.0)}


def test_figures_restated_by_later_pulls(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)

    rows = [("a", D1, at(1, 2), 1, 100.0, 5.0, 1.0), ("b", D1, at(1, 2), 1, 100.0, None, 3.0),
            ("a", D1, at(2, 2), 2, 300.0, 5.0, 1.0),  # late: the desk has its figures at this hour
            ("a", D2, at(3, 1), 3, 1.0, 1.0, None), ("a", D2, at(3, 1), 3, 1.0, 1.0, None),
            ("a", D3, at(9, 0), 4, 2.0, None, None)]
    landed = spark.createDataFrame(
        [(*r[:4], None, "{}", *r[4:]) for r in rows],
        "id string, snapshot_date date, started_at timestamp, pull_id long, last_updated timestamp, "
        "body string, market_cap double, total_volume double, price_change_percentage_24h double")
    got = {(r.snapshot_date, r.figure): (r.shown, r.current) for r in restated_figures(landed).collect()}
    assert got == {(D1, "total_cap"): (200.0, 400.0), (D1, "hhi"): (0.5, 0.625),
                   (D3, "assets"): (0.0, 1.0), (D3, "total_cap"): (None, 2.0), (D3, "hhi"): (None, 1.0)}
