import os

import pytest

from jobloom.schemas import RAW_FILES
from jobloom.session import start_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables, plus one raw file with no postings because having no files is an error."""
    tables = dict.fromkeys(odd_tables.build_all_tables(), [])
    tables[RAW_FILES] = [
        file for file in odd_tables.raw_files() if file["body"] == "{}"
    ]
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), tables)
