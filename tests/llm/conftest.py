import os

import pytest


@pytest.fixture(scope="session")
def docs_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
