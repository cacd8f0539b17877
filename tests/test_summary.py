"""Summaries of retained history against a plain recount, and what they send between tasks."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

from tidemark.operators import summary

PRE = "quote_currency string, product_id string, cycle_id long, last_cycle long, _vol double, _n long, _mn timestamp, _mx timestamp"
START = datetime(2024, 1, 1)


def made_trades(cycles: int, longest: int, count: int):
    """Made-up trades of a few products, each retained for up to ``longest`` cycles or, now and then, to the end."""
    rng = random.Random(5)
    rows = []
    for _ in range(count):
        cycle = rng.randrange(cycles)
        last = cycles - 1 if rng.random() < 0.05 else min(cycles - 1, cycle + rng.randrange(longest))
        seen = START + timedelta(seconds=cycle)
        rows.append((rng.choice(["USD", "EUR"]), f"p{rng.randrange(9)}", cycle + 7, last + 7, float(rng.randrange(100)), rng.randrange(1, 4), seen, seen))
    return rows


def test_summaries_equal_a_recount(spark):
    cycles = 12 * summary.PART
    rows = made_trades(cycles, 5 * summary.PART, 400)
    wanted = [(c, q) for c in random.Random(6).sample(range(7, cycles + 7), 150) for q in ("USD", "EUR")]
    pre, emit = spark.createDataFrame(rows, PRE), spark.createDataFrame(wanted, "cycle_id long, quote_currency string")
    expected = {}
    for cycle, currency in wanted:
        held = [r for r in rows if r[0] == currency and r[2] <= cycle <= r[3]]
        if held:
            expected[cycle, currency] = (sum(r[4] for r in held), sum(r[5] for r in held), len({r[1] for r in held}), min(r[6] for r in held), max(r[7] for r in held))
    for rsd in (None, 0.01):
        found = summary.summaries_from_preaggregate(pre, emit, 7, cycles + 6, rsd).collect()
        assert len(found) == len(expected)
        assert {(r.cycle_id, r.quote_currency): tuple(r)[2:] for r in found} == expected


def test_blocks_of_cycles_are_not_shuffled(spark, capsys):
    pre = spark.createDataFrame(made_trades(300, 200, 20), PRE)
    emit = pre.select("cycle_id", "quote_currency").distinct().localCheckpoint()
    summary.summaries_from_preaggregate(pre, emit, 7, 306).explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert [re.sub(r"#\d+L?", "", keys) for keys in shuffles] == ["quote_currency, _part"]
