"""Every job of ``flowlane.plans`` by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlane.plans import bands, cars, colors, events, feeds, lines, members, people, purchases

Job = Callable[[SparkSession, str], DataFrame]
