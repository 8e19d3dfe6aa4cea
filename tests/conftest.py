import os

import pytest

from marquee.session import build_session
from marquee.sources.tables import TableFolder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession. Its time zone is far from UTC and observes DST, to expose time zone dependent results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def working(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "working"))


@pytest.fixture
def published(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "published"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config options, and restore the originals after the test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
