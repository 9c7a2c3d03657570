import pytest

from dimflow.operators import joins


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def salted_keys(no_broadcast, monkeypatch):
    """Record the join key expression of each join that detects a hot key to salt."""
    join_keys = []
    original_hot_values = joins.hot_values

    def spy_hot_values(values, partitions):
        if hot_keys := original_hot_values(values, partitions):
            join_keys.extend(values.columns)
        return hot_keys

    monkeypatch.setattr(joins, "hot_values", spy_hot_values)
    return join_keys
