import pytest

from market_signals.llm import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with broadcast joins, then with the broadcast threshold disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
