"""Record a run's stage durations in the format used by the timing reports."""

import logging
import secrets
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from cifhouse.warehouse import Warehouse
from cifhouse.warehouse.schemas import STAGE_TIMINGS, get_control_schemas

log = logging.getLogger(__name__)


class StageTimer:
    """Time the stages of a run. Stages process all entries and tables at once, so no entry or table is recorded."""

    def __init__(self) -> None:
        self._run_id = time.time_ns() // 1000
        self._rows: list[tuple] = []

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        started_ts = datetime.now(UTC)
        start_monotonic = time.monotonic()
        yield
        elapsed_s = time.monotonic() - start_monotonic
        log.info("%s took %.1f s", name, elapsed_s)
        self._rows.append(
            (secrets.randbits(63), self._run_id, name, started_ts, elapsed_s)
        )

    def save(self, warehouse: Warehouse) -> None:
        schema = "timing_id bigint, run_id bigint, stage string, started_ts timestamp, elapsed_s double"
        warehouse.define(get_control_schemas(STAGE_TIMINGS))
        warehouse.append(
            {
                STAGE_TIMINGS: warehouse.spark.createDataFrame(self._rows, schema).hint(
                    "rebalance"
                )
            }
        )
