"""Helpers for building test input and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
