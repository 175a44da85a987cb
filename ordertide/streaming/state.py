"""Per-key state functions of the stateful streams.

They run in Python workers with one key's rows of a micro-batch.  The module
imports nothing from the rest of the library and is pickled by value, so
executors need no installed copy of the package to run it.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

MILLIS_PER_DAY = 86_400_000


def sensor_runs(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Five-reading count windows of one sensor; state: (lines seen, open run sum)."""
    lines, run_sum = state.get if state.exists else (0, 0)
    rows = pd.concat(list(chunks)).sort_values("seq")
    out = []
    for seq, count in zip(rows["seq"].tolist(), rows["count"].tolist()):
        lines += 1
        run_sum += int(count)
        if lines % 5 == 0:
            out.append((key[0], lines // 5, seq, run_sum))
            run_sum = 0
    state.update((lines, run_sum))
    yield pd.DataFrame(out, columns=["sensor_id", "window_index", "last_seq", "total_count"])


def daily_firings(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count-triggered day sums of one key; state: its open days as JSON."""
    days = json.loads(state.get[0]) if state.exists else {}
    watermark = state.getCurrentWatermarkMs()
    rows = pd.concat(list(chunks)).sort_values("seq")
    out = []
    for seq, ts, msg in zip(rows["seq"].tolist(), rows["ts_ms"].tolist(), rows["message"].tolist()):
        day_index = int(ts) // MILLIS_PER_DAY
        if (day_index + 1) * MILLIS_PER_DAY <= watermark:
            continue  # its day has closed: a late message
        n, total = days.get(str(day_index), (0, 0))
        n += 1
        total += 0 if msg is None or pd.isna(msg) else int(msg)
        days[str(day_index)] = (n, total)
        if n % 4 == 0:
            out.append((key[0], pd.Timestamp(day_index * MILLIS_PER_DAY, unit="ms").date(), n // 4, seq, total))
    days = {d: v for d, v in days.items() if (int(d) + 1) * MILLIS_PER_DAY > watermark}
    state.update((json.dumps(days),))
    yield pd.DataFrame(out, columns=["daily", "day", "firing", "last_seq", "running_sum"])



def sum_changes(threshold: int, exact: bool, key_name: str, out_name: str):
    """State function of a retract changelog of ``SUM(value) HAVING``: with
    ``exact`` the sum must equal ``threshold``, otherwise exceed it.  State per
    key: (sum so far or null, number of non-null values)."""

    def qualifies(v):
        return v is not None and (v == threshold if exact else v > threshold)

    def fn(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, seen = state.get if state.exists else (None, 0)
        total = None if seen == 0 else total
        rows = pd.concat(list(chunks)).sort_values("seq")
        out = []
        for seq, v in zip(rows["seq"].tolist(), rows["value"].tolist()):
            if v is None or pd.isna(v):
                continue
            before = total
            total = int(v) if before is None else before + int(v)
            seen += 1
            if before == total:
                continue
            if qualifies(before):
                out.append((seq, False, key[0], before))
            if qualifies(total):
                out.append((seq, True, key[0], total))
        state.update((total if total is not None else 0, seen))
        yield pd.DataFrame(out, columns=["change_seq", "is_add", key_name, out_name])

    return fn


cloudpickle.register_pickle_by_value(sys.modules[__name__])
