"""Candidates of a large bucket are all compared with each other."""

import numpy as np

from haulwise.llm.components import candidate_links


def test_no_pair_of_a_large_bucket_is_lost(spark):
    # made-up signatures: items 2k and 2k + 1 agree with each other and with no other item
    pairs, functions = 1100, 128
    signs = np.random.default_rng(1).integers(0, 1 << 16, (pairs, functions), dtype=np.uint16)
    signatures = spark.createDataFrame([(i, bytearray(signs[i // 2].tobytes())) for i in range(2 * pairs)], "item long, signature binary")
    buckets = signatures.selectExpr("7L as bucket", "item", f"{2 * pairs}L as n", "0L as lowest")
    found = {tuple(sorted(r)) for r in candidate_links(buckets, signatures, 0.8, functions).collect()}
    assert found == {(2 * k, 2 * k + 1) for k in range(pairs)}
