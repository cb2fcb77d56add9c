"""Fault injection that fails a job at a chosen write to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from riskloom.sources.files import Location


@contextmanager
def stopped_before(path_substring: str) -> Iterator[None]:
    """Fail the enclosed job after it writes the data for a matching path, but before it writes the commit marker."""
    write_text = Location.write_text

    def write_or_fail(location: Location, text: str) -> None:
        if path_substring in location.path:
            raise RuntimeError("stopped for the test")
        write_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Location, "write_text", write_or_fail)
        yield
