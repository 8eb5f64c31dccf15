"""The repair of facts without USD amounts, on rows made up for the test."""

from datetime import date
from decimal import Decimal as D

from tideline import workspace
from tideline.plans.usd_backfill import backfill_usd

FACT = (
    "order_code string, country string, order_dt date, local_total_order_amt decimal(10,2), local_tax_amt decimal(10,2), "
    "exchange_rate decimal(15,7), us_total_order_amt decimal(23,8), usd_tax_amt decimal(23,8)"
)


def test_open_rows_take_the_latest_earlier_rate(spark):
    run = workspace.new_run_dir(spark, "backfill_test")
    day = [date(2024, 1, d) for d in range(1, 9)]
    rows = [
        ("whole", "IND", day[4], D(80), D(8), D(40), D(2), D("0.2")),
        ("open", "IND", day[4], D(80), None, None, None, None),
        ("zero", "IND", day[3], D(100), D(5), D(0), None, None),
        ("early", "IND", day[0], D(80), D(8), None, None, None),
        ("no date", "IND", None, D(80), D(8), None, None, None),
        ("us", "US", day[7], D(7), D(1), None, None, None),
    ]
    spark.createDataFrame(rows, FACT).write.parquet(f"{run}/fact")
    rates = [(day[1], D(1), D(20)), (day[1], D(1), D(10)), (day[2], None, D(0)), (day[3], None, None), (day[5], None, D(99)), (None, D(3), D(3))]
    rates = spark.createDataFrame(rates, "date date, usd2usd decimal(10,7), usd2inr decimal(10,7)")
    report = {(r.country, r.order_dt): tuple(r)[2:] for r in backfill_usd(spark, f"{run}/fact", rates, f"{run}/report").collect()}
    assert report == {
        ("IND", day[4]): (1, day[1], D(10), D(8)), ("IND", day[3]): (1, day[1], D(10), D(10)), ("IND", day[0]): (1, None, None, None),
        ("IND", None): (1, None, None, None), ("US", day[7]): (1, day[1], D(1), D(7)),
    }
    first = sorted(map(tuple, spark.read.parquet(f"{run}/fact").collect()))
    assert rows[0] in first and rows[3] in first and rows[4] in first and len(first) == len(rows)
    assert ("open", "IND", day[4], D(80), None, D(10), D(8), None) in first
    again = backfill_usd(spark, f"{run}/fact", rates, f"{run}/report")
    assert {r.order_dt for r in again.collect()} == {day[0], None}
    assert sorted(map(tuple, spark.read.parquet(f"{run}/fact").collect())) == first
