import numpy as np
from txnguard.operators.aggregate import row_blocks


def _blobs(spark, n=1500, d=4, outliers=8, seed=0):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, size=(n // 2, d)), rng.normal(6, 1, size=(n - n // 2, d))])
    far = rng.normal(0, 1, size=(outliers, d)) + 25
    rows = [(i, row.tolist()) for i, row in enumerate(np.vstack([x, far]))]
    return spark.createDataFrame(rows, "id long, v array<double>"), set(range(n, n + outliers))


def test_blocks_have_a_given_number_of_rows_at_most(spark):
    df = spark.createDataFrame([([float(i)],) for i in range(50)], "v array<double>").coalesce(1)
    blocks = row_blocks(df, "v", most=20)
    found = [x.ravel().tolist() for _, x in blocks.collect()]
    blocks.unpersist()
    assert [len(x) for x in found] == [20, 20, 10] and sum(found, []) == list(range(50))


def test_blocks_hold_rows_of_one_flag_in_order(spark):
    df = spark.createDataFrame([([float(i), 1.0], i % 3 == 0) for i in range(50)], "v array<double>, held boolean").coalesce(1)
    blocks = row_blocks(df, "v", "held", dtype="<f4")
    found = blocks.collect()
    blocks.unpersist()
    for held in (True, False):
        rows = np.concatenate([x for flag, x in found if flag == held])
        assert rows[:, 0].tolist() == [i for i in range(50) if (i % 3 == 0) == held]
