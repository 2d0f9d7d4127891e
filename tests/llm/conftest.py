from __future__ import annotations

import pytest
from pyspark import cloudpickle

import filterlens


@pytest.fixture(scope="session", autouse=True)
def shipped_code():
    """Workers get the package by value, so it need not be installed."""
    cloudpickle.register_pickle_by_value(filterlens)
    yield
    cloudpickle.unregister_pickle_by_value(filterlens)
