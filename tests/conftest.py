import os
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.session import build_session, changed_setting
from cardsieve.sources.published import PublishedFolder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cardsieve-tests",
        {
            # Retry a failed task once to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            # Thousands of queries share this session; keep their generated code and plans from exhausting JVM memory.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            # Keep small inputs spread over several partitions so that tests catch bugs at partition boundaries.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_setting(spark, name, value)
        )


@pytest.fixture
def counting_reads(spark):
    """Return a function that gives a pass-through DataFrame and an accumulator counting its row evaluations."""

    def with_read_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return with_read_counter


@pytest.fixture
def crash_after_storing(monkeypatch):
    """Return a context manager that injects and expects a stream failure between a batch's write and its commit."""
    original_add_batch = PublishedFolder.add_batch

    def add_batch_then_fail(folder, batch_id, **tables):
        original_add_batch(folder, batch_id, **tables)
        raise InterruptedError("planned crash")

    @contextmanager
    def expect_crash():
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned crash"
        ):
            patch.setattr(PublishedFolder, "add_batch", add_batch_then_fail)
            yield

    return expect_crash


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory with 10,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory of synthetic edge cases: hot keys, duplicates, ties, nulls, NaN and infinities."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which only the model tables have rows."""
    tables = {
        name: rows if name.startswith("forest") else []
        for name, rows in made_up.make_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables, files=1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
