import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.operators.ordered import MIN_SLICE_ROWS_CONF
from tallyhouse.schema import LEDGER
from tallyhouse.session import build_session
from tallyhouse.streaming.feed import StreamSource
from tests.messy import generate_messy_tables
from tests.support import arrow_table, settings, values, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "2",
            # Use a zone with daylight saving to verify that results ignore the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    overrides = {
        MIN_SLICE_ROWS_CONF: 3,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 16,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def extracts(tmp_path_factory):
    """Write the given tables to a new folder, and return its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("extracts"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def deliver(tmp_path):
    """Write rows to a new Parquet file in the feed folder, and return its ``StreamSource``."""
    folder = tmp_path / "feed"
    folder.mkdir()

    def write_feed_file(rows, table=LEDGER, **options):
        filename = f"delivery-{len(list(folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(table, rows), folder / filename)
        return StreamSource(str(folder), **options)

    return write_feed_file


@pytest.fixture
def result_of(spark, extracts):
    """Run a job on the given tables, and return its rows as sorted tuples."""
    return lambda job, **tables: values(JOBS[job](spark, extracts(**tables)))
