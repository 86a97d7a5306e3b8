import pytest

from riskframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="riskframe-tests")
    yield session
    session.stop()
