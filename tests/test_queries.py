"""Each job against its DuckDB statement of the same result, on stored tables."""

import pytest

from flowlane.plans import cars, events, lines, people, purchases
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

# One output folder per second of arrival: exact, but slow on the larger tables.
PER_SECOND_OUTPUTS = {
    "lines_text_per_batch": (lines.lines_text_per_batch, lines.LINES_PER_BATCH_SQL),
    "people_json_per_batch": (people.people_json_per_batch, people.PEOPLE_PER_BATCH_SQL),
}


def check(spark, folder, fn, sql):
    got = rows_of_spark(fn(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(PER_SECOND_OUTPUTS))
def test_per_second_outputs_match_duckdb(spark, data_root, name):
    fn, sql = PER_SECOND_OUTPUTS[name]
    check(spark, f"{data_root}/sf0.001", fn, sql)
