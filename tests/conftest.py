import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pricelens.session import build_session

    ckpt = tempfile.mkdtemp(prefix="pricelens-ckpt-")
    s = build_session(
        "local[8]",
        "pricelens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": ckpt,
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
