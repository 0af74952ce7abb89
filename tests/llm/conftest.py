import pytest

from quintet.llm import corpus


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that ``corpus`` materializes during the test."""
    plans = []
    original_materialize = corpus.materialize_as_table

    def record_and_materialize(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_materialize(rows)

    monkeypatch.setattr(corpus, "materialize_as_table", record_and_materialize)
    return plans
