"""Each job with a reference SQL statement equals it, on the tables with odd rows and on the smallest scale."""

import pytest

from derrick.plans import (
    fields,
)
from derrick.streaming import aggregates
from oracle import assert_same


def test_streams_converge_to_batch(spark, odd):
    assert_same(aggregates.telemetry_daily_stream(spark, odd), odd, aggregates.TELEMETRY_DAILY_STREAM_SQL)
