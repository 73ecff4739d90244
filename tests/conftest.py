import os

import duckdb
import pytest

from textloom.session import build_session

RAW_TABLES = ["title_lines", "stop_words", "delimiter_set", "link_lines", "league_lines",
              "visit_lines", "post_lines"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="textloom-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def duck_over(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_over(tables_dir)


def lines_df(spark, lines, with_received_at=False):
    if with_received_at:
        return spark.createDataFrame(lines, "received_at timestamp_ntz, line string")
    return spark.createDataFrame([(x,) for x in lines], "line string")
