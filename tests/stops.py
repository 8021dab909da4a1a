"""Fault injection that simulates a node failure at a given commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from gridledger.sinks.files import Location


@contextmanager
def stopped_at(
    table: str, version: int, *, after_commit: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a table version commits, and assert the block raises."""
    original_publish = Location.publish_text

    def publish_with_failure(location: Location, text: str) -> None:
        is_target = location.path.endswith(f"/{table}/_commits/{version:010d}.json")
        if after_commit or not is_target:
            original_publish(location, text)
        if is_target:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_text", publish_with_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
