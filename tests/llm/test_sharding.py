"""Sharding: exact sizes, no row lost, and draws that follow the uniform shuffle."""

import numpy as np

from cohortlens.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_every_row_gets_one_slot(spark):
    docs = spark.range(1003).selectExpr("id doc_id", "if(id % 3 = 0, null, 'x') text", "1 shard", "id _rank0")
    rows = shuffle_into_shards(docs, shards=8, blocks=16, shard_parts=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    sizes = [sum(r.shard == i for r in rows) for i in range(8)]
    assert max(sizes) - min(sizes) <= 1
    for i in range(8):
        assert sorted(r.slot for r in rows if r.shard == i) == list(range(sizes[i]))
    again = shuffle_into_shards(docs, shards=8, blocks=16, shard_parts=4).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in again}


def test_null_and_repeated_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a")] * 20 + [(7, "b")] * 13, "doc_id long, text string")
    rows = shuffle_into_shards(docs, shards=4, blocks=4, shard_parts=2).collect()
    assert sorted(sum(r.shard == i for r in rows) for i in range(4)) == [8, 8, 8, 9]
    assert sum(r.text == "b" for r in rows) == 13
    assert shuffle_into_shards(docs.limit(0), blocks=4, shard_parts=2).count() == 0


def test_matrix_sums():
    blocks, places = [0, 5, 100, 17], [30, 31, 61, 0]
    matrix = communication_matrix(np.random.default_rng(1), blocks, places)
    assert matrix.sum(axis=1).tolist() == blocks and matrix.sum(axis=0).tolist() == places


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(5)
    own = np.bincount([hypergeometric(rng, 12, 20, 9) for _ in range(20_000)], minlength=10) / 20_000
    other = np.bincount(rng.hypergeometric(12, 20, 9, 200_000), minlength=10) / 200_000
    assert np.abs(own - other).max() < 0.015
    large = [hypergeometric(rng, 4 * 10**10, 6 * 10**10, 10**8) for _ in range(50)]
    assert abs(np.mean(large) - 4 * 10**7) < 5 * 4900 / 50**0.5
