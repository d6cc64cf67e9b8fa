"""K-way merge using a loser tree with offset-value coding to skip known common prefixes.

Each key's offset-value code holds the position and value of the first word that differs from the key
it last lost to (Ng and Kakehi, 2008; Bingmann, Eberle and Sanders, 2017). All keys on a winner's path
are coded relative to that winner, so a smaller code implies a smaller key. The keys themselves are
compared only when their codes are equal, starting after the known common prefix.
"""

from array import array

import numpy as np

_WORD_BITS = 32
_EQUAL = 0


def merge_runs(
    words: np.ndarray, lcp: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of rows of 32-bit ``words`` and return the sort order and its LCP array, in words.

    Consecutive ``run_offsets`` delimit a sorted, non-empty run. ``lcp`` holds each row's longest common
    prefix length, in words, with the previous row of its run, and is 0 for the first row of a run.
    """
    n_runs = len(run_offsets) - 1
    width = words.shape[1]
    flat_words = memoryview(words.reshape(-1))
    exhausted_code = (width + 1) << _WORD_BITS
    next_word = words[np.arange(len(words)), np.minimum(lcp, width - 1)]
    codes = np.where(
        lcp < width, (width - lcp.astype(np.int64)) << _WORD_BITS | next_word, _EQUAL
    )
    next_codes = np.roll(codes, -1)
    next_codes[run_offsets[1:] - 1] = exhausted_code
    next_codes = memoryview(next_codes)
    heads = run_offsets[:-1].tolist()
    leaves = range(n_runs, 2 * n_runs)
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())] for leaf in leaves
    ]
    loser_runs = [None] * n_runs
    loser_codes = [None] * n_runs

    def replay_path(run: int, code: int, path: list[int]) -> tuple[int, int]:
        """Replay the tournament for the head of ``run`` along ``path``, storing each loser and returning the winner."""
        for node in path:
            stored_code = loser_codes[node]
            if code < stored_code:
                continue
            if code > stored_code:
                loser_codes[node], code = code, stored_code
                loser_runs[node], run = run, loser_runs[node]
            elif _EQUAL < code < exhausted_code:
                n_remaining = (code >> _WORD_BITS) - 1
                current_end = (heads[run] + 1) * width
                stored_end = (heads[loser_runs[node]] + 1) * width
                while (
                    n_remaining
                    and flat_words[current_end - n_remaining]
                    == flat_words[stored_end - n_remaining]
                ):
                    n_remaining -= 1
                if not n_remaining:
                    loser_codes[node] = _EQUAL
                elif (
                    flat_words[current_end - n_remaining]
                    < flat_words[stored_end - n_remaining]
                ):
                    loser_codes[node] = (
                        n_remaining << _WORD_BITS | flat_words[stored_end - n_remaining]
                    )
                else:
                    loser_codes[node] = (
                        n_remaining << _WORD_BITS
                        | flat_words[current_end - n_remaining]
                    )
                    loser_runs[node], run = run, loser_runs[node]
        return run, code

    for run_idx, path in enumerate(paths):
        run, code = run_idx, int(codes[heads[run_idx]])
        for node in path:
            if loser_runs[node] is None:
                loser_runs[node], loser_codes[node] = run, code
                break
            run, code = replay_path(run, code, [node])

    order, winner_codes = array("q"), array("q")
    while code < exhausted_code:
        row = heads[run]
        order.append(row)
        winner_codes.append(code)
        heads[run] = row + 1
        run, code = replay_path(run, next_codes[row], paths[run])
    return np.asarray(order), width - (np.asarray(winner_codes) >> _WORD_BITS)
