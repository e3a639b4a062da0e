"""The operators give the same rows again after an executor has taken its files with it."""

import pytest

from quotewright.llm.__main__ import OPERATORS
from quotewright.llm.corpus import read_table
from quotewright.session import map_concurrently


@pytest.mark.alone
def test_results_survive_the_loss_of_all_shuffle_output(at_scale, small_dir):
    def apply(name):
        operator, *tables = OPERATORS[name]
        return operator(*(read_table(at_scale, small_dir, table) for table in tables))

    def printed(result):
        return sorted(map(repr, result.collect()))

    results = map_concurrently(at_scale, apply, OPERATORS)
    before = map_concurrently(at_scale, printed, results)
    environment = at_scale.sparkContext._jsc.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    assert all(before) and map_concurrently(at_scale, printed, results) == before
