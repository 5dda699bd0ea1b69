import os
from pathlib import Path

import pytest

from courtline.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8,
                         extra={"spark.ui.showConsoleProgress": "false"})


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 landing folders."""
    return Path(os.environ["TEST_DATA_DIR"])
