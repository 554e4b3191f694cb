import numpy as np
import pyarrow as pa
import pytest


@pytest.fixture(scope="package")
def loans(spark):
    """600 synthetic loans whose target depends on ``risk``; ``echo`` is a noisy copy and other features are uninformative."""
    rng = np.random.default_rng(10)
    risk = rng.normal(size=600)
    columns = {
        "sk_id_curr": np.arange(600) + 2**40,
        "target": (risk + rng.normal(size=600) / 2 > 1).astype(np.int32),
        "risk": np.where(rng.random(600) < 0.03, np.nan, risk),
        "echo": risk + rng.normal(size=600) * 0.8,
        "noise": np.where(rng.random(600) < 0.03, np.inf, rng.normal(size=600)),
        "constant": np.full(600, 0.11),
        "empty": pa.nulls(600, pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


@pytest.fixture(scope="package")
def features(loans):
    return loans.columns[2:]
