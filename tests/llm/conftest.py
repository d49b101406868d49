"""Fixture for checking that JVM-only operators do not use Python UDFs."""

import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def no_python_on_executors(monkeypatch):
    """Fail if a Python, pandas or Arrow UDF is added to a plan. All of them go through the patched method."""

    def fail_on_udf(*_):
        raise AssertionError("a Python function was put into the plan")

    monkeypatch.setattr(UserDefinedFunction, "__call__", fail_on_udf)
