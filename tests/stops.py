"""Fault injection that interrupts a job mid-write to simulate a node failure."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from boroscope.sources.store import MARK_SUCCESS_SETTING, Table


class Stopped(Exception):
    """Raised to simulate a job failure in a test."""


@contextmanager
def fail_from_nth_write(nth, table_class=Table):
    """From the ``nth`` write on, write the data files but fail before the success marker."""
    original_save = table_class._save
    write_counter = count(1)

    def save_or_fail(table, writer, path):
        if next(write_counter) < nth:
            return original_save(table, writer, path)
        original_save(table, writer.option(MARK_SUCCESS_SETTING, False), path)
        raise Stopped(path)

    with patch.object(table_class, "_save", save_or_fail):
        yield
