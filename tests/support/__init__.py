"""Shared test data and assertion helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.comparing")
