"""Atomic publishing of versioned output folders.

Each run writes to a new timestamped subfolder, then commits by adding a numbered JSON metadata
file to `_versions/`. Readers use the highest version, so they never see an in-progress or aborted
run. Each output folder supports one writer at a time.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from tablework import folders

logger = logging.getLogger(__name__)


class Version(NamedTuple):
    """The version number and metadata of an output folder. Version 0 means nothing has been published yet."""

    number: int
    content: dict


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/_versions/{number:010d}.json"


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest version in `folder`. Version numbers are contiguous, so a binary search avoids listing files."""

    def is_unpublished(number: int) -> bool:
        return not folders.exists(spark, _version_path(folder, number))

    upper_bound = next(
        number for number in (1 << power for power in count()) if is_unpublished(number)
    )
    latest = (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
        )
        - 1
    )
    return Version(
        latest,
        (
            json.loads(folders.read_text(spark, _version_path(folder, latest)))
            if latest
            else {}
        ),
    )


def get_published_content(spark: SparkSession, folder: str) -> dict:
    """Return the latest version's metadata. Raises `FileNotFoundError` if nothing has been published."""
    version = get_current_version(spark, folder)
    if not version.number:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return version.content


def publish_version(
    spark: SparkSession, folder: str, previous: Version, metadata: dict
) -> None:
    """Commit `metadata` as the version after `previous`. Fails if a concurrent run committed that version first."""
    folders.create_text_file(
        spark, _version_path(folder, previous.number + 1), json.dumps(metadata)
    )
    logger.info("published version %d of %s", previous.number + 1, folder)


def generate_run_name() -> str:
    """Generate a unique subfolder name prefixed with a UTC timestamp."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def is_run_name(name: str) -> bool:
    """Return whether `name` matches the format of `generate_run_name`."""
    return re.fullmatch(r"\d{8}T\d{6}-[0-9a-f]{8}", name) is not None


@contextmanager
def new_export(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new output path and publish it as the current export if the block succeeds."""
    previous = get_current_version(spark, folder)
    run_name = generate_run_name()
    yield f"{folder}/{run_name}"
    publish_version(spark, folder, previous, {"export": run_name})


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published export."""
    return f"{folder}/{get_published_content(spark, folder)['export']}"
