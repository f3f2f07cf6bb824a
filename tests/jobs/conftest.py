import os
from pathlib import Path

import pytest

# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    b"CartesianProduct",
    b"BroadcastNestedLoopJoin",
    b"BatchEvalPython",
)


@pytest.fixture(autouse=True)
def only_scalable_plans(spark):
    """Check Spark's event log for unscalable operators in every executed plan, including intermediate ones."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    with log_path.open("rb") as events:
        events.seek(0, os.SEEK_END)
        yield
        assert not {
            name for line in events for name in UNSCALABLE_OPERATORS if name in line
        }
