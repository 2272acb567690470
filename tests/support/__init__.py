"""Test helpers: synthetic tables and simple, unoptimised reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
