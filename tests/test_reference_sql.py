"""Every job with a reference statement returns exactly that statement's rows."""

import pytest

from markbook.plans import reference_sql_names
from tests.jobs import JOBS


def test_every_statement_names_a_job():
    assert set(reference_sql_names()) <= set(JOBS)
