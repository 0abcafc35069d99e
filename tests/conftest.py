import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from helpers import make_spark


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dermatrix-test-")
