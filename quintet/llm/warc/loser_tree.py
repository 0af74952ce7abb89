"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge_sorted_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs in ascending order, buffering one tuple per run. The merge is stable: earlier runs win ties.

    Each internal node stores the run that lost the comparison there. When the winning run advances, it is compared
    only with the losers on its path to the root: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(runs)

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in reversed(range(1, k)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), (k + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
