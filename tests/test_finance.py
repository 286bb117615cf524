"""Allocation of receipts against exact fractions, and models on short histories."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from starloom.plans import finance

LINES = "order_id bigint, order_item_id bigint, product_id bigint, item_total decimal(18,2)"


def _expected(lines, receipts):
    by_order = defaultdict(list)
    for order, item, _, total in lines:
        by_order[order].append((item, total))
    found = {(order, item): Decimal(0) for order, item, *_ in lines}
    for order, paid in receipts:
        sold = [(item, int(total * 100)) for item, total in by_order[order] if total and total > 0]
        if not sold:
            found[order, None] = paid
            continue
        cents, whole = int(paid * 100), sum(total for _, total in sold)
        shares = {item: Fraction(cents * total, whole) for item, total in sold}
        left = cents - sum(int(share) for share in shares.values())
        first = sorted(shares, key=lambda item: (int(shares[item]) - shares[item], item))[:left]
        for item, share in shares.items():
            found[order, item] = Decimal(int(share) + (item in first)) / 100
    return found


def test_allocation_equals_exact_fractions(spark, monkeypatch):
    # Made-up orders; order 0 holds a third of all lines, most of one amount.
    monkeypatch.setattr(finance, "_TIE_BUCKET", 7)
    rng = random.Random(3)
    amounts = [Decimal("9.99"), Decimal("9.99"), Decimal("0.01"), Decimal("0.00"), Decimal("-5.00"), Decimal("120.50"), None]
    lines = [(0 if k % 3 == 0 else rng.randrange(1, 40), k, k % 5, rng.choice(amounts)) for k in range(400)]
    lines.append((90, 1000, 1, Decimal("0.00")))
    receipts = [(order, Decimal(rng.randrange(1, 90_000)) / 100) for order in [*range(30), 90, 91]]
    frame = finance.allocate(spark.createDataFrame(lines, LINES), spark.createDataFrame(receipts, "order_id bigint, paid decimal(38,2)"))
    rows = frame.collect()
    assert {(row["order_id"], row["order_item_id"]): row["received"] for row in rows} == _expected(lines, receipts)
    assert len(rows) == len(lines) + 2
