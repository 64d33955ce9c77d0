"""K-way merge of sorted, front-coded string runs that avoids re-comparing known prefixes."""

from collections.abc import Iterable, Sequence

_EXHAUSTED = (-1, b"")


def merge_front_coded(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> tuple[list[int], list[int]]:
    """Merge sorted runs and return each string's run index and LCP length, in merged order.

    A run encodes each string as the length of its longest common prefix (LCP) with the previous
    string, and the remaining suffix. Strings must not contain null bytes.

    Each node of the loser tree stores the loser of its comparison and the loser's LCP with the
    winner. On the path of the string just emitted, all LCPs are relative to that string, as is the
    front code of its successor. The longer LCP therefore wins without a byte comparison. Bytes are
    only compared when the LCPs are equal, starting after the common prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    sources = [iter(run) for run in runs] + [iter(())] * (n_leaves - len(runs))
    first_entries = [next(source, _EXHAUSTED) for source in sources]
    heads = [suffix + b"\0" for _, suffix in first_entries]
    losers: list[int | None] = [None] * n_leaves
    loser_lcps = [0] * n_leaves
    paths = [
        [(n_leaves + leaf) >> level for level in range(1, n_leaves.bit_length())]
        for leaf in range(n_leaves)
    ]

    def sift_up(run: int, lcp: int, path: list[int]) -> tuple[int, int]:
        for node in path:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    losers[node],
                    loser_lcp,
                )
            elif loser_lcp == lcp >= 0:
                key = heads[run]
                loser_key = heads[losers[node]]
                pos = lcp
                while key[pos] == loser_key[pos] != 0:
                    pos += 1
                loser_lcps[node] = pos
                if loser_key[pos] < key[pos]:
                    losers[node], run = run, losers[node]
        return run, lcp

    # Build the tree by sifting each run's first string up to the first empty node.
    for leaf, path in enumerate(paths):
        n_filled = next(
            (level for level, node in enumerate(path) if losers[node] is None),
            len(path),
        )
        run, lcp = sift_up(leaf, first_entries[leaf][0], path[:n_filled])
        if n_filled < len(path):
            losers[path[n_filled]], loser_lcps[path[n_filled]] = run, lcp

    run_indices, merged_lcps = [], []
    while lcp >= 0:
        run_indices.append(run)
        merged_lcps.append(lcp)
        lcp, suffix = next(sources[run], _EXHAUSTED)
        heads[run] = heads[run][:lcp] + suffix + b"\0"
        run, lcp = sift_up(run, lcp, paths[run])
    return run_indices, merged_lcps
