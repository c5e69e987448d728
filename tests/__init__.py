"""Test suite for ledgerloom."""

import pytest

pytest.register_assert_rewrite("tests.support")
