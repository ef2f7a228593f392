"""The id filter lets its ids pass, and few others."""

import numpy as np

from postlake.llm.filters import BITS, bits_for, id_filter, passes


def test_filter(spark):
    r = np.random.default_rng(1)
    ids, others = (r.integers(-(2**63), 2**63 - 1, 50_000) for _ in range(2))
    rows = spark.createDataFrame([(int(i),) for i in ids] + [(None,)], "id long").repartition(3)
    for size in (BITS, 1 << 20):
        filled = id_filter(rows, size)
        assert len(filled) == size // 8 and passes(filled, ids).all()
        assert passes(filled, others).mean() < 2 * len(ids) / size + 0.001
    assert not passes(id_filter(rows.limit(0)), ids).any()
    assert bits_for(0) == BITS and bits_for(10**7) >= 16 * 10**7 and bits_for(10**12) == 1 << 29
