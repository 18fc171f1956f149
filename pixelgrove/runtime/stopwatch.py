"""Wall-clock timing for job stages."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

log = logging.getLogger(__name__)


class StageTimer:
    """Records a run's start time and the duration of each stage in seconds."""

    def __init__(self) -> None:
        self.started_at = datetime.now(timezone.utc)
        self.timings: list[tuple[str, float]] = []

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a block. Spark evaluates lazily, so the block must include the action to measure."""
        start_time = time.perf_counter()
        yield
        elapsed = round(time.perf_counter() - start_time, 3)
        self.timings.append((name, elapsed))
        log.info("Stage %s took %.1f s", name, elapsed)
