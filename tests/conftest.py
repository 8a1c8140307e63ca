import os
import tempfile

import duckdb
import pytest

from vodlake.session import build_session

# Folder holding the sf0.001, sf0.01 and sf0.1 test tables.
DATA_DIR = os.environ["TEST_DATA_DIR"]
RAW = ["manifests", "segments", "title_catalog", "metadata_docs", "channel_routes"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false"}
    session = build_session("vodlake-tests", master="local[4]", conf=conf)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vodlake-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the raw tables of a folder as views, one per folder."""
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in RAW:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
            cache[folder] = con
        return cache[folder]

    return connect
