from __future__ import annotations

import pytest

from rocznik.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="rocznik-tests")
    yield session
    session.stop()
