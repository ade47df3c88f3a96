from __future__ import annotations

from contextlib import ExitStack

import pytest

from citeloom import settings
from citeloom.session import build_session
from citeloom.sources.mirror import Mirror
from tests.odd_rows import write_edge_case_folder
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of the test."""
    with ExitStack() as cleanup:

        def override_conf(key: str, value: object) -> None:
            previous = spark.conf.get(key, None)
            if previous is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, previous)
            spark.conf.set(key, str(value))

        yield override_conf


@pytest.fixture
def as_if_large(configure):
    """Force large-input query plans by disabling broadcast joins and partition coalescing."""
    configure(settings.SMALL_INPUT_BYTES.key, 0)
    configure(settings.BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def files_read(monkeypatch):
    """Record the paths of the snapshot files read during the test."""
    paths, original_lines = [], Mirror.lines

    def lines_spy(mirror, requested_paths):
        paths.extend(requested_paths)
        return original_lines(mirror, requested_paths)

    monkeypatch.setattr(Mirror, "lines", lines_spy)
    return paths
