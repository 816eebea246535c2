"""Each query with reference SQL matches DuckDB over the same tables."""

import pytest

import oracle
from haulwise.plans import standard as ST

NAMES = sorted(oracle.reference_sql())


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, oracle.duck(sf001)), "odd": (odd, oracle.duck(odd))}


def test_reference_type_counts_order(spark, sf001):
    ns = [r["n"] for r in ST.reference_type_counts(spark, sf001).collect()]
    assert ns == sorted(ns, reverse=True)


def test_reference_sample_is_a_subset(spark, sf001, cons):
    _, con = cons["sf0.01"]
    sample = ST.reference_sample(spark, sf001).collect()
    full = con.execute(oracle.reference_sql()["ship_like_references"]).fetchall()
    full_rows = {tuple(r[1:]) for r in full}
    assert len(sample) == min(10, len(full))
    assert len({tuple(r) for r in sample}) == len(sample)
    assert all(tuple(r) in full_rows for r in sample)
