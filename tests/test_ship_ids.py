"""The Ship ID index equals a full recomputation after any changes, and refreshes read only what changed."""

import random
from datetime import datetime, timedelta

from haulwise import paths, schemas
from haulwise.operators import extract as X
from haulwise.plans import ship_ids as SI

START = datetime(2026, 1, 1)


def _random_row(rng, ref, at):
    """A made-up reference; few orders and values, so that ties and withdrawals are common."""
    return (ref, rng.randrange(12), "N1", rng.choice(["Ship ID"] * 5 + ["PO"]), rng.choice(["A", "B", "C", "D", " ", None]),
            None, at, rng.choice([False] * 4 + [True, None]))


def _pairs(df):
    return sorted(map(tuple, df.select("order_id", "ship_id").collect()))


def test_equals_recomputation_after_random_changes(spark):
    rng, root = random.Random(4), paths.new_run_dir(spark, "ship-id-test")
    table = {n: _random_row(rng, n, START if n % 9 else None) for n in range(90)}
    for step in range(1, 5):
        refs = spark.createDataFrame(list(table.values()), schemas.ORDER_REFERENCES)
        index = SI.refresh(spark, refs, root, START + timedelta(days=step))
        assert _pairs(SI.ship_ids(index)) == _pairs(X.latest_ship_id(refs))
        at = START + timedelta(days=step, hours=1)
        for n in rng.sample(range(90 + 10 * step), 35):
            table[n] = _random_row(rng, n, at + timedelta(hours=rng.randrange(3)))


def test_runner_up_takes_over_and_exhausted_orders_are_read_again(spark):
    row = lambda n, value, day, deleted=False: (n, 1, "N1", "Ship ID", value, None, START + timedelta(days=day), deleted)
    refs = spark.createDataFrame([row(n, f"V{n}", n) for n in range(6)], schemas.ORDER_REFERENCES)
    index = SI.build_index(refs)
    assert [r["value"] for r in index.first()["best"]] == ["V5", "V4", "V3"]

    def without(ids):
        changes = spark.createDataFrame([row(n, f"V{n}", 10, True) for n in ids], schemas.ORDER_REFERENCES)
        left = refs.where(~refs["order_reference_id"].isin(ids)).unionByName(changes)
        nothing = refs.limit(0)
        run = lambda source: _pairs(SI.ship_ids(SI.update_index(index, changes, source, paths.new_run_dir(spark, "ship-id-test"))))
        return run(left), run(nothing)

    assert without([5]) == ([(1, "V4")], [(1, "V4")])
    assert without([3, 4, 5]) == ([(1, "V2")], [])  # only now are all references needed
    assert without([0, 1, 2, 3, 4, 5]) == ([], [])
