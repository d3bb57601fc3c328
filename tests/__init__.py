"""Test suite for the library. All users, sessions and scores in the tests are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
