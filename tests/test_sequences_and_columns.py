"""Frequent sequences, column correlations, pooled isotonic fits and the factorisation search."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from orchard.operators import isotonic as ISO
from orchard.operators.correlation import correlations
from orchard.operators.sequences import frequent_sequences


def sequence_rows(spark, sequences):
    rows = [(u, i, t) for u, items in enumerate(sequences) for t, i in enumerate(items)]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, at int")


def found_sequences(spark, sequences, one_in):
    found = frequent_sequences(sequence_rows(spark, sequences), ["at"], one_in).collect()
    result = {tuple(r["items"]): (r["freq"], r["confidence"]) for r in found}
    assert len(result) == len(found)
    return result


def test_sequences_keep_their_order(spark):
    assert found_sequences(spark, [(1, 2, 3), (1, 3), (3, 1)], 3) == {
        (1, 2): (1, pytest.approx(1 / 3)), (1, 3): (2, pytest.approx(2 / 3)), (2, 3): (1, 1.0),
        (3, 1): (1, pytest.approx(1 / 3)), (1, 2, 3): (1, 1.0),
    }
    assert found_sequences(spark, [], 20) == {}


def test_sequences_match_every_list_counted(spark):
    draw = random.Random(4)
    sequences = [draw.sample(range(7), draw.randint(1, 7)) for _ in range(140)]
    counts = {}
    for items in sequences:
        for size in range(1, len(items) + 1):
            for chosen in itertools.combinations(items, size):
                counts[chosen] = counts.get(chosen, 0) + 1
    # One in 20 of 140 users is exactly 7.
    expected = {k: (n, pytest.approx(n / counts[k[:-1]])) for k, n in counts.items() if len(k) > 1 and n >= 7}
    assert 7 in counts.values()
    assert found_sequences(spark, sequences, 20) == expected


def test_tied_values_share_their_mean_rank(spark):
    rows = [(1, [1.0, 1.0, 5.0]), (2, [2.0, 2.0, 5.0]), (3, [2.0, 3.0, 5.0]), (4, [4.0, 4.0, 5.0])]
    df = spark.createDataFrame(rows, "id int, v array<double>")
    found = {(r.column1, r.column2): r for r in correlations(df, ["id"], "v", 3).collect()}
    assert found[0, 1].spearman == pytest.approx(4.5 / (4.5 * 5) ** 0.5)
    assert found[0, 1].pearson == pytest.approx(np.corrcoef([1, 2, 2, 4], [1, 2, 3, 4])[0, 1])
    assert (found[0, 2].n_rows, found[0, 2].pearson, found[0, 2].spearman) == (4, None, None)
    empty = correlations(df.where("id > 9"), ["id"], "v", 3).collect()
    assert sorted(tuple(r) for r in empty) == [(0, 1, 0, None, None), (0, 2, 0, None, None), (1, 2, 0, None, None)]


def test_isotonic_fit_is_the_same_by_ranges(spark):
    n = 200_000
    noise = (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("noise")
    rows = spark.range(n).select((F.col("id") / n).alias("feature"), noise).select(
        (F.col("feature") + F.col("noise")).alias("label"), "feature", F.lit(1.0).alias("weight")
    )
    single = rows.select(F.col("feature").alias("low"), F.col("feature").alias("high"), "label", "weight")
    blocks = ISO.pool_ranges(single, 10_000)
    assert blocks.count() < 10_000
    assert blocks.agg(F.sum("weight")).first()[0] == n
    whole, ranged = (
        np.array(sorted((r.feature, r.fitted) for r in ISO.knots(ISO.fit(rows, size), rows).collect()))
        for size in (10 * n, 10_000)
    )
    assert np.allclose(whole, ranged, rtol=0, atol=1e-9)
