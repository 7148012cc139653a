"""Corpus fixtures. `TOKENIZER_DIR` is the directory of public tokenizer vocabulary files."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from carelens.llm import relational
from tests.comparison import get_physical_plan


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def no_broadcasts(large_plans: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Plan joins as if every table were too large to broadcast."""
    monkeypatch.setattr(relational, "BROADCAST_ROWS", -1)


@pytest.fixture
def without_python(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail if any DataFrame materialized during the test needs a Python worker or a cross join."""
    materialize, plans = relational.materialize, []

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(relational, "materialize", materialize_spy)
    yield
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )
