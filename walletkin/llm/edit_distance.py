"""Banded, bit-parallel Levenshtein distance for small distance thresholds."""

from os.path import commonprefix


def bounded_edit_distance(first: str, second: str, max_distance: int) -> int | None:
    """Return the character-level edit distance, or None if it exceeds ``max_distance``.

    Only the central ``2 * max_distance + 1`` diagonals of the dynamic programming matrix can be within
    the threshold. Deltas between adjacent cells are stored as bit vectors that shift down one row per
    column (Hyyrö, 2003). Values never decrease along a diagonal, which allows an early exit once the
    threshold is exceeded.
    """
    distance = abs(len(first) - len(second))
    if distance > max_distance:
        return None
    for _ in range(2):
        prefix_len = len(commonprefix([first, second]))
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]

    high_bit = 1 << 2 * max_distance
    band_mask = 2 * high_bit - 1
    final_diagonal = 1 << max_distance + len(first) - len(second)
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each character to its bitmask of matching band rows and the column where it was last updated.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        mask, last_column = match_masks.get(character, (0, column))
        return mask >> column - last_column

    for column in range(-max_distance, len(second)):
        if column + max_distance < len(first):
            next_char = first[column + max_distance]
            match_masks[next_char] = (
                get_match_mask(next_char, column) | high_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(second[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal:
            distance += 1
            if distance > max_distance:
                return None
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        vertical_pos = (
            (diagonal_zero & vertical_pos) | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return distance
