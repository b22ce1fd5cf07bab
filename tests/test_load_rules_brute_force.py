"""Incremental-load and merge row selection against brute-force Python versions."""

from __future__ import annotations

import random

import pytest

from ledgerlake.plans.load import incremental_rows, upsert_rows

SCHEMA = "transaction_id string, status string, amount double"


def _key(row):
    # NULL lowest, then by value: the order the rules compare other columns in.
    return tuple((v is not None, v) for v in row[1:])


def brute_incremental(stored, incoming):
    stored_ids = {r[0] for r in stored if r[0] is not None}
    added = []
    by_id = {}
    for r in incoming:
        if r[0] is not None:
            by_id.setdefault(r[0], set()).add(r)
    for tid, versions in by_id.items():
        if tid not in stored_ids:
            added.append(min(versions, key=_key))
    stored_unkeyed = {r for r in stored if r[0] is None}
    for r in {r for r in incoming if r[0] is None}:
        if r not in stored_unkeyed:
            added.append(r)
    return sorted(added, key=repr)


def brute_upsert(stored, incoming):
    result = {}
    for source in (stored, incoming):
        by_id = {}
        for r in source:
            if r[0] is not None:
                by_id.setdefault(r[0], set()).add(r)
        for tid, versions in by_id.items():
            result[tid] = max(versions, key=_key)
    return sorted(result.values(), key=repr)


def _random_rows(rng, n):
    ids = [None, "T1", "T2", "T3", "T4", "T5"]
    statuses = [None, "Completed", "Returned", " Returned"]
    amounts = [None, 1.0, 2.5, -3.0]
    return [(rng.choice(ids), rng.choice(statuses), rng.choice(amounts)) for _ in range(n)]


@pytest.mark.parametrize("seed", range(6))
def test_incremental_rows_match_brute_force(spark, seed):
    # Made-up sheets with repeated rows, repeated ids and NULLs.
    rng = random.Random(seed)
    stored, incoming = _random_rows(rng, 8), _random_rows(rng, 12)
    got = incremental_rows(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(incoming, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_incremental(stored, incoming)


@pytest.mark.parametrize("seed", range(6))
def test_upsert_rows_match_brute_force(spark, seed):
    rng = random.Random(100 + seed)
    stored, incoming = _random_rows(rng, 10), _random_rows(rng, 7)
    got = upsert_rows(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(incoming, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_upsert(stored, incoming)


def test_quarantine_takes_the_first_reason(spark):
    import datetime as dt

    from ledgerlake.operators import staging
    from ledgerlake.operators.quality import quarantine_reasons
    from ledgerlake.schemas import DATE_TABLE, DISTRIBUTORS, PRODUCTS, SALESPERSONS, TRANSACTIONS

    day = dt.datetime(2025, 3, 1)
    calendar = spark.createDataFrame([(day, 2025, 1, 3, "March", 9, "Saturday", True, False)], DATE_TABLE)
    products = spark.createDataFrame([("P1", "Tea", "Drinks", 1.0, 0.5, 1, True)], PRODUCTS)
    distributors = spark.createDataFrame([("D1", "Alpha", "North", None, None, None, True)], DISTRIBUTORS)
    salespersons = spark.createDataFrame([("S1", "Ada", "North", "Team 1", None, None)], SALESPERSONS)

    def tx(tid, when, product, distributor, salesperson, revenue):
        row = dict.fromkeys(TRANSACTIONS.fieldNames())
        row.update(transaction_id=tid, transaction_date=when, product_id=product, distributor_id=distributor,
                   salesperson_id=salesperson, revenue_ngn=revenue)
        return tuple(row[c] for c in TRANSACTIONS.fieldNames())

    rows = [
        (tx(None, None, None, "DX", None, None), "missing_id"),
        (tx("A", None, "P1", "D1", "S1", 1.0), "outside_calendar"),
        (tx("B", dt.datetime(2026, 1, 1), "P1", "D1", "S1", 1.0), "outside_calendar"),
        (tx("C", day, "PX", "DX", None, None), "unknown_product"),
        (tx("D", day, None, "D1", "S1", 1.0), "unknown_product"),
        (tx("E", day + dt.timedelta(hours=5), "P1", "DX", "S1", 1.0), "unknown_distributor"),
        (tx("F", day, "P1", None, None, 1.0), "unknown_salesperson"),
        (tx("G", day, "P1", "d1", "S1", 1.0), "unknown_distributor"),
        (tx("H", day, "P1", "D1", "SX", None), "unknown_salesperson"),
        (tx("I", day, "P1", "D1", "S1", None), "missing_amounts"),
        (tx("J", day, "P1", None, "S1", 2.0), None),
        (tx("K", day, "P1", "D1", "S1", 2.0), None),
    ]
    raw = spark.createDataFrame([r for r, _ in rows], TRANSACTIONS)
    got = quarantine_reasons(
        raw, staging.stg_date(calendar), staging.stg_products(products),
        staging.stg_distributors(distributors), staging.stg_salespersons(salespersons),
    ).select("transaction_id", "reason").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(r[0], reason) for r, reason in rows], key=repr)
