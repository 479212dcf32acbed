"""The operators are designed for large inputs, so these tests force the large-input code paths."""

import pytest


@pytest.fixture(autouse=True)
def take_large_input_paths(as_if_large):
    """Apply the `as_if_large` fixture to every test in this directory."""
