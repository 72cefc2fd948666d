import os

import duckdb
import pytest

from drivelens.session import build_session

TELEMETRY = ["samples", "recordings", "drivers", "id_requests", "channels"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001():
    con = duckdb.connect()
    for t in TELEMETRY:
        path = os.path.join(data_dir("sf0.001"), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
