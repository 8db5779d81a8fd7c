"""Track a filing's lines across amendments by matching each version one-to-one against the current lines."""

import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, count

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Line = tuple


def match_restated_lines(
    lines: Sequence[Line], previous_lines: Sequence[Line]
) -> dict[int, int]:
    """Map the index of each restated line to the index of its match in `previous_lines`.

    Lines that agree on four or three fields are matched first, regardless of position. Two fields are weak
    evidence, since most lines in a filing share a date and code, so these matches must also preserve the order
    of the surrounding matches. The candidate closest to the line's expected position is chosen, with ties
    broken by lowest index.
    """
    matches: dict[int, int] = {}
    for num_fields in (4, 3, 2):
        matched_positions, unmatched_by_key = sorted(matches), defaultdict(list)
        for candidate in sorted(
            set(range(len(previous_lines))) - set(matches.values())
        ):
            for key in combinations(enumerate(previous_lines[candidate]), num_fields):
                unmatched_by_key[key].append(candidate)

        last_matched_pos = -1
        for pos, line in enumerate(lines):
            if pos not in matches:
                next_idx = bisect_right(matched_positions, pos)
                low = matches.get(last_matched_pos, -1)
                high = (
                    matches[matched_positions[next_idx]]
                    if next_idx < len(matched_positions)
                    else len(previous_lines)
                )
                allowed = (
                    range(low + 1, high)
                    if num_fields == 2
                    else range(len(previous_lines))
                )
                candidate_lists = (
                    unmatched_by_key.get(key, ())
                    for key in combinations(enumerate(line), num_fields)
                )
                if (
                    candidate := _find_nearest_position(
                        candidate_lists, low + pos - last_matched_pos, allowed
                    )
                ) is None:
                    continue
                matches[pos] = candidate
                for key in combinations(
                    enumerate(previous_lines[candidate]), num_fields
                ):
                    del unmatched_by_key[key][
                        bisect_left(unmatched_by_key[key], candidate)
                    ]
            last_matched_pos = pos
    return matches


def _find_nearest_position(
    candidate_lists: Iterator[Sequence[int]], expected: int, allowed: range
) -> int | None:
    """Return the allowed position closest to `expected` across the sorted lists, or None if there is none."""
    neighbors = []
    for positions in candidate_lists:
        idx = bisect_left(positions, min(max(expected, allowed.start), allowed.stop))
        neighbors += [
            pos for pos in positions[max(idx - 1, 0) : idx + 1] if pos in allowed
        ]
    return min(neighbors, key=lambda pos: (abs(pos - expected), pos), default=None)


class FilingLineState:
    """The current state of one filing's lines. Each line has a slot ID that is stable across versions."""

    def __init__(self) -> None:
        self._slots: list[int] = []
        self._lines: dict[int, Line] = {}

    def amend(self, lines: Sequence[Line]) -> list[int]:
        """Upsert the next version's lines and return their slot IDs. Omitted lines are retained.

        A new line gets a new slot, inserted after the preceding line's. If no lines match, all are appended.
        """
        matches = match_restated_lines(
            lines, [self._lines[slot] for slot in self._slots]
        )
        slots = []
        insertions = defaultdict(list)
        slot_counter = count(len(self._slots))
        insert_after = -1 if matches else len(self._slots) - 1
        for pos in range(len(lines)):
            if pos in matches:
                slots.append(self._slots[insert_after := matches[pos]])
            else:
                slots.append(next(slot_counter))
                insertions[insert_after].append(slots[-1])
        self._lines.update(zip(slots, lines, strict=True))
        self._slots = insertions[-1] + [
            slot
            for idx, existing in enumerate(self._slots)
            for slot in (existing, *insertions.get(idx, ()))
        ]
        return slots


def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each filing's ``lines`` with their ``slots``. Input must be sorted by ``base`` and version.

    State holds only the current lines, regardless of the length of the amendment chain.
    """
    current_base, state = None, FilingLineState()
    for batch in batches:
        slots = []
        for base, lines in zip(
            batch["base"].to_pylist(), batch["lines"].to_pylist(), strict=True
        ):
            if base != current_base:
                current_base, state = base, FilingLineState()
            slots.append(state.amend([tuple(line.values()) for line in lines]))
        yield batch.drop_columns("lines").append_column(
            "slots", pa.array(slots, pa.list_(pa.int32()))
        )
