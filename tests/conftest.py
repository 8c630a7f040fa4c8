import json
import os

import pytest

from bedpulse.cli import main
from bedpulse.operators.joins import ROWS_PER_SALT_SETTING
from bedpulse.session import build_session
from bedpulse.sources.tables import table_location
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[6,2]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Use only the C1 JIT compiler, since tests run many code paths just a few times each.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.default.parallelism": "3",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone. This one has a half-hour offset
            # and a DST transition within the edge-case data.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(spark):
    """Force large-scale query plans: disable broadcast joins and treat repeated keys as skewed."""
    settings = {
        ROWS_PER_SALT_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def run(spark, capsys, odd_dir):
    """Run a CLI command and return its report. `@name` values resolve to edge-case table paths."""

    def run_command(command: str, *flags: str, **options: object) -> dict | None:
        argv = [command, *flags]
        for name, value in options.items():
            value = str(value)
            resolved = (
                table_location(odd_dir, value[1:]) if value.startswith("@") else value
            )
            argv += [f"--{name.replace('_', '-')}", resolved]
        main(argv)
        return json.loads(capsys.readouterr().out or "null")

    return run_command
