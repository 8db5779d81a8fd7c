"""Model fixtures shared across test modules."""

import pytest

from lockstep.llm.queries import default_piece_model


@pytest.fixture(scope="session")
def piece_model():
    return default_piece_model()
