"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(frame):
    """Build a multi-partition document DataFrame with extra columns that collide with operators' internal names."""
    return lambda rows, schema=DOCUMENT_SCHEMA: with_conflicting_columns(
        frame(schema, rows).repartition(3, "text")
    )
