"""Local alignment of two word sequences within a band of diagonals (banded Smith-Waterman)."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    template: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best alignment's score and the ordered (template, text) positions of its matches.

    Template word ``i`` is compared only with text words ``i + min_offset`` to ``i + max_offset``,
    so the cost is independent of the text length.
    """
    band_width = max_offset - min_offset + 1
    positions = np.arange(len(template))[:, None] + np.arange(
        min_offset, max_offset + 1
    )
    in_bounds = (positions >= 0) & (positions < len(text))
    is_match = in_bounds & (text.take(positions, mode="clip") == template[:, None])
    match_scores = np.where(is_match, MATCH, MISMATCH)

    # One row per template word and one column per diagonal, zero-padded on the top and right.
    scores = np.zeros((len(template) + 1, band_width + 1), np.int64)
    gap_penalties = GAP * np.arange(band_width)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        partial_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(partial_scores - gap_penalties) + gap_penalties

    row, column = divmod(int(scores.argmax()), band_width + 1)
    best_score, matches = int(scores[row, column]), []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                matches.append((row, int(positions[row, column])))
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, matches[::-1]
