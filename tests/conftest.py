import contextlib
import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameReader

from evenkeel.session import get_session
from evenkeel.sources.filesystem import Folder
from evenkeel.sources.store import BUCKETS_SETTING
from tests.awkward_data import write_edge_case_tables
from tests.support import INPUT_TABLES, add_parquet_file, sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        BUCKETS_SETTING: "3",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(input_dir)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        add_parquet_file(input_dir, table, [])
    return str(input_dir)


@pytest.fixture(scope="session", params=["awkward", "sf0.01"])
def data_dir(request, awkward_data) -> str:
    return (
        awkward_data if request.param == "awkward" else sample_data_dir(request.param)
    )


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job just before or after it publishes its nth commit."""

    @contextlib.contextmanager
    def inject_failure(nth: int, published: bool = False):
        call_counter = itertools.count(1)
        original_publish = Folder.publish_text

        def publish_or_fail(folder, name, text):
            should_fail = next(call_counter) == nth
            if published or not should_fail:
                original_publish(folder, name, text)
            if should_fail:
                raise OSError("cut off for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="cut off for the test"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def buckets_read(monkeypatch):
    """Return a context manager that records the buckets read per table (per path if unbucketed)."""

    @contextlib.contextmanager
    def track_reads():
        buckets = defaultdict(set)
        original_read = DataFrameReader.parquet

        def parquet_spy(reader, *paths):
            for path in paths:
                match = re.search(r"(\w+)/_write=[^/]+/_bucket=(\d+)$", path)
                buckets[match[1] if match else path].add(
                    int(match[2]) if match else "all"
                )
            return original_read(reader, *paths)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", parquet_spy)
            yield buckets

    return track_reads
