"""K-way merge of front-coded runs using a longest common prefix (LCP) aware loser tree.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

_EXHAUSTED = (-1, b"")

Run = Iterator[tuple[int, bytes]]
MergeResult = tuple[list[bytes], list[int], list[int]]


def merge_runs(runs: Sequence[Run]) -> MergeResult:
    """Return the full output of ``merge_runs_in_batches`` as a single batch."""
    return next(merge_runs_in_batches(runs, step=None))


def merge_runs_in_batches(
    runs: Sequence[Run], step: int | None
) -> Iterator[MergeResult]:
    """Merge sorted runs of (LCP length with the previous string, remaining bytes).

    Yields batches of ``step`` strings, along with their LCP lengths and source run indices.
    Input strings must not contain null bytes; output strings are null-terminated.

    Each node stores the LCP length between its loser and its winner. Along the path of the last
    emitted string, that winner is the same string the next candidate is front-coded against. Of two
    strings, the one with the longer LCP is smaller, so bytes are compared only on a tie, starting
    from the end of the common prefix.
    """
    num_runs = len(runs)
    first_entries = [next(run, _EXHAUSTED) for run in runs]
    heads = [tail + b"\0" for _, tail in first_entries]
    pending = [(run, lcp) for run, (lcp, _) in enumerate(first_entries)]
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    strings, lcps, source_runs = [], [], []

    run, lcp = 0, -1
    while pending or lcp >= 0:
        if pending:
            run, lcp = pending.pop()
        else:
            if len(strings) == step:
                yield strings, lcps, source_runs
                strings, lcps, source_runs = [], [], []
            strings.append(heads[run])
            lcps.append(lcp)
            source_runs.append(run)
            lcp, tail = next(runs[run], _EXHAUSTED)
            heads[run] = heads[run][:lcp] + tail + b"\0"

        node = run + num_runs
        while node := node >> 1:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node] = run, lcp
                run, lcp = other_run, other_lcp
            elif other_lcp == lcp >= 0:
                head = heads[run]
                other_head = heads[other_run]
                offset = lcp
                while (byte := head[offset]) == other_head[offset] and byte:
                    offset += 1
                loser_lcps[node] = offset
                if byte > other_head[offset]:
                    losers[node], run = run, other_run
    yield strings, lcps, source_runs
