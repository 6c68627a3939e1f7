import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marquee.sources.catalog import CATALOG_COLUMNS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="marquee-test-run-")


def catalog_rows(spark, rows):
    """A raw catalogue from dicts; unspecified columns are null."""
    data = [tuple(r.get(c) for c in CATALOG_COLUMNS) for r in rows]
    schema = ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
    return spark.createDataFrame(data, schema)


def film(i, **kw):
    base = {"id": f"tt{i:07d}", "title": f"Film {i}", "link": f"https://example.org/title/tt{i:07d}/",
            "year": "2010", "language": "English"}
    base.update(kw)
    return base
