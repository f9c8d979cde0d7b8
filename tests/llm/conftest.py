import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(scope="session")
def corpora() -> Path:
    """Return the directory containing test corpora of various sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail if granary code is pickled by reference: local workers can import it, but cluster executors cannot."""
    original_check = cloudpickle._should_pickle_by_reference
    pickled_by_reference = set()

    def check_and_record(obj, name=None):
        if (is_by_reference := original_check(obj, name)) and getattr(
            obj, "__module__", ""
        ).startswith("granary"):
            pickled_by_reference.add(obj)
        return is_by_reference

    monkeypatch.setattr(cloudpickle, "_should_pickle_by_reference", check_and_record)
    yield
    assert not pickled_by_reference
