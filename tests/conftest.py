"""Fixtures providing a shared Spark session and an isolated warehouse per test."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from driftmill.session import WORKSTATION_SETTINGS, build_session
from driftmill.sources.files import Files
from driftmill.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.small_inputs import create_or_stop
from tests.support import AT_SCALE_SETTINGS, sample_dir, settings

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", WORKSTATION_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


@pytest.fixture(autouse=True)
def interruptible_writes(monkeypatch):
    monkeypatch.setattr(Files, "create", create_or_stop)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def at_scale(spark):
    with settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all selected ``side_by_side`` tests concurrently and report each result separately.

    End-to-end jobs on tiny inputs spend most of their time waiting for Spark. Marked tests may
    only take the ``spark`` and ``warehouse`` fixtures and must not change session settings.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        parent_warehouse = pyfuncitem.funcargs["warehouse"]
        with ThreadPoolExecutor(8) as pool:
            for index, item in enumerate(pyfuncitem.session.items):
                if item.get_closest_marker("side_by_side"):
                    isolated_warehouse = Warehouse(
                        parent_warehouse.spark, parent_warehouse.path(str(index))
                    )
                    fixtures = {
                        "spark": parent_warehouse.spark,
                        "warehouse": isolated_warehouse,
                    }
                    arguments = [
                        fixtures[name]
                        for name in inspect.signature(item.obj).parameters
                    ]
                    item.stash[_FUTURE_KEY] = pool.submit(item.obj, *arguments)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
