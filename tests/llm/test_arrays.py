"""Tests that a Python worker releases memory after a task completes."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gridloom.llm.arrays import releases_memory

PROC_STATUS_PATH = Path("/proc/self/status")


def get_rss_mb():
    return int(PROC_STATUS_PATH.read_text().partition("RssAnon:")[2].split()[0]) / 1024


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="reads the memory figures of Linux"
)
def test_completed_task_releases_memory():
    def task(sizes):
        for size in sizes:
            buffers = [np.ones(size, np.uint8) for _ in range(2000)]
            copies = [pa.concat_arrays([pa.array(buffer)]) for buffer in buffers]
            # The surviving buffer is allocated above the rest, so the heap cannot simply shrink.
            yield buffers[-1], len(copies)

    baseline_rss_mb = get_rss_mb()
    results = list(releases_memory(task)(iter([50_000])))

    assert [(len(last_buffer), n_copies) for last_buffer, n_copies in results] == [
        (50_000, 2000)
    ]
    assert get_rss_mb() - baseline_rss_mb < 40
