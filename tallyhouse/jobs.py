"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import bars, credit, csv_files, trips

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (bars, credit, csv_files, trips, streaming)
    for name in package.__all__
}
