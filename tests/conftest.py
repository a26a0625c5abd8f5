import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyglass.session import build_session
from tallyglass.sources.files import FileSystemClient
from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a fractional UTC offset exposes results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows(spark):
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them when the test ends."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stopped(monkeypatch):
    """Simulate a crash just before or after a version is committed, and expect the block to fail."""

    @contextmanager
    def simulate_crash(*, version: int, published: bool = False):
        create_text = FileSystemClient.create_text

        def failing_create_text(fs, path, text):
            is_target_version = int(Path(path).stem) == version
            if published or not is_target_version:
                create_text(fs, path, text)
            if is_target_version:
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(FileSystemClient, "create_text", failing_create_text)
            yield

    return simulate_crash
