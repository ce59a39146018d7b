"""Edit distance threshold checks that usually avoid computing the full Levenshtein distance.

The full distance takes quadratic time, so cheaper bounds that never change the result run first.
The common prefix and suffix are stripped. A greedy alignment then matches chunks of one text in the
other, in order, and counts edits only in the gaps. This upper bound confirms most near-duplicates.
Texts that only share a passage are rejected by a lower bound computed on a prefix or suffix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    sqrt,
    struct,
    substr,
    when,
)

from flowgauge.llm.text import let

# The alignment matches chunks of CHUNK_SIZE characters. It searches LOOKAHEAD bytes ahead, plus
# LOOKAHEAD_GROWTH bytes for each byte skipped since the last match.
CHUNK_SIZE = 16
LOOKAHEAD = 128
LOOKAHEAD_GROWTH = 8

# Unrelated texts almost always need at least one edit per this many characters. Only used to size
# the prefix or suffix for the lower bound.
CHARACTERS_PER_EDIT = 1.65

# Up to this length in bytes, the exact edit distance is cheaper to compute than its bounds.
SHORT_TEXT_LENGTH = 80


def allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edits that satisfy ``min_similarity``, given the longer text's length."""
    # The epsilon compensates for floating-point products that fall just below an integer.
    return floor(length * (1 - min_similarity) + 5e-7).cast("int")


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two texts, or space-joined word arrays, meet an edit similarity threshold."""
    ours = concat_ws(" ", left)
    theirs = concat_ws(" ", right)

    def is_within_threshold(ours: Column, theirs: Column, allowed: Column) -> Column:
        stripped = _strip_common_affixes(ours.cast("binary"), theirs.cast("binary"))
        bounded_check = let(
            stripped, lambda pair: _within_edit_distance(pair[0], pair[1], allowed)
        )
        is_short = (
            greatest(octet_length(ours), octet_length(theirs)) <= SHORT_TEXT_LENGTH
        )
        return when(is_short, _within_levenshtein(ours, theirs, allowed)).otherwise(
            bounded_check
        )

    max_edits = allowed_edits(
        greatest(F.length(ours), F.length(theirs)), min_similarity
    )
    return _let_many(is_within_threshold, ours, theirs, max_edits)


def _let_many(body: Callable[..., Column], *values: Column) -> Column:
    """Bind multiple values with ``let`` and pass them to ``body``."""
    fields = {f"value_{n}": value for n, value in enumerate(values)}
    bindings = struct(*(value.alias(name) for name, value in fields.items()))
    return let(bindings, lambda bound: body(*(bound[name] for name in fields)))


def _strip_common_affixes(ours: Column, theirs: Column) -> Column:
    """Strip the common prefix and suffix from two UTF-8 encoded texts and return both as strings."""
    sizes = F.length(ours), F.length(theirs)

    def find_affix_length(
        max_size: Column, place: Callable[[Column], Column]
    ) -> Column:
        def try_extend(size: Column, power: Column) -> Column:
            new_size = size + call_function("shiftleft", lit(1), power)
            is_equal = substr(ours, place(new_size), new_size) == substr(
                theirs, place(new_size), new_size
            )
            return when((new_size <= max_size) & is_equal, new_size).otherwise(size)

        powers = sequence(log2(max_size + 1).cast("int"), lit(0))
        return aggregate(powers, lit(0), try_extend)

    def align_to_char_boundary(offset: Column, step: int) -> Column:
        def skip_continuation_byte(offset: Column, _: Column) -> Column:
            is_continuation = substr(ours, offset + 1, lit(1)).between(b"\x80", b"\xbf")
            return when(is_continuation, offset + step).otherwise(offset)

        # A UTF-8 character has at most three continuation bytes.
        return aggregate(lit([1, 2, 3]), offset, skip_continuation_byte)

    def slice_texts(prefix_len: Column, suffix_len: Column) -> Column:
        slices = (
            substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (ours, theirs)
        )
        return array(*(text.cast("string") for text in slices))

    def strip_affixes(prefix_len: Column) -> Column:
        suffix_start = sizes[0] - find_affix_length(
            least(*sizes) - prefix_len, lambda size: -size
        )
        return let(
            sizes[0] - align_to_char_boundary(suffix_start, 1),
            partial(slice_texts, prefix_len),
        )

    return let(
        align_to_char_boundary(find_affix_length(least(*sizes), lambda _: lit(1)), -1),
        strip_affixes,
    )


def _within_edit_distance(ours: Column, theirs: Column, allowed: Column) -> Column:
    """Check whether the edit distance between two texts is at most ``allowed``."""
    # Binary values support random access, whereas strings must be scanned from the start.
    encoded = theirs.cast("binary")

    def finalize(state: Column) -> Column:
        def check_threshold(edits: Column) -> Column:
            # The lower bound and the exact distance both reject fastest from the less similar end.
            should_reverse = F.length(state["skipped"]) > state["head"]
            oriented = (
                when(should_reverse, reverse(text)).otherwise(text)
                for text in (ours, theirs)
            )
            return (edits <= allowed) | _let_many(
                partial(_fallback_distance_check, allowed, edits), *oriented
            )

        remainder = substr(encoded, state["place"]).cast("string")
        return let(_add_gap_edits(state, remainder, allowed), check_threshold)

    return aggregate(
        regexp_extract_all(ours, lit(f"(?s).{{1,{CHUNK_SIZE}}}"), 0),
        _alignment_state(
            place=lit(1), skipped=lit(""), edits=lit(0), head=lit(None).cast("int")
        ),
        lambda state, chunk: _advance_alignment(state, chunk, encoded, allowed),
        finalize,
    )


def _fallback_distance_check(
    allowed: Column, walked_edits: Column, ours: Column, theirs: Column
) -> Column:
    """Check the edit distance when the alignment's upper bound exceeds ``allowed``.

    Removing the same number of trailing characters from both texts never increases their distance.
    If the remaining prefixes already exceed the threshold, so do the full texts.
    """
    lengths = F.length(ours), F.length(theirs)
    prefix_len = (allowed * CHARACTERS_PER_EDIT).cast("int")

    def compute_prefix_distance(trim_len: Column) -> Column:
        return levenshtein(
            F.left(ours, lengths[0] - trim_len), F.left(theirs, lengths[1] - trim_len)
        )

    lower_bound = let(greatest(*lengths) - prefix_len, compute_prefix_distance)
    is_rejected = (walked_edits > prefix_len) & (lower_bound > allowed)
    return when(is_rejected, False).otherwise(
        _within_levenshtein(ours, theirs, allowed)
    )


def _within_levenshtein(ours: Column, theirs: Column, allowed: Column) -> Column:
    return call_function("levenshtein", ours, theirs, allowed) >= 0


def _alignment_state(
    place: Column, skipped: Column, edits: Column, head: Column
) -> Column:
    """Build the accumulator struct for the greedy alignment.

    ``place`` is the byte position after the last matched chunk, ``skipped`` is the unmatched text
    since that chunk, and ``edits`` is the edit count before it. ``head`` is the number of characters
    before the first matched chunk, or null if nothing has matched yet.
    """
    fields = {"place": place, "skipped": skipped, "edits": edits, "head": head}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _advance_alignment(
    state: Column, chunk: Column, encoded: Column, allowed: Column
) -> Column:
    """Search for ``chunk`` in the ``encoded`` text and return the updated alignment state."""
    position = state["place"]
    skipped = state["skipped"]
    edits = state["edits"]
    head = coalesce(state["head"], F.length(skipped))
    chunk_bytes = octet_length(chunk)
    lookahead_bytes = LOOKAHEAD + LOOKAHEAD_GROWTH * octet_length(skipped)
    lookahead = substr(encoded, position, lookahead_bytes).cast("string")

    def advance_past_match(gap: Column) -> Column:
        next_position = position + octet_length(gap) + chunk_bytes
        return _alignment_state(
            next_position, lit(""), _add_gap_edits(state, gap, allowed), head
        )

    match_state = let(
        call_function("substring_index", lookahead, chunk, lit(1)), advance_past_match
    )
    miss_state = _alignment_state(
        position, concat(skipped, chunk), edits, state["head"]
    )
    is_contiguous = (skipped == "") & (
        substr(encoded, position, chunk_bytes) == chunk.cast("binary")
    )
    no_gap_state = _alignment_state(position + chunk_bytes, skipped, edits, head)
    return (
        when(is_contiguous, no_gap_state)
        .when(lookahead.contains(chunk), match_state)
        .otherwise(miss_state)
    )


def _add_gap_edits(state: Column, gap: Column, allowed: Column) -> Column:
    """Return the accumulated edit count plus the cost of turning the skipped text into ``gap``.

    Uses the exact distance if it is cheap to compute and the total can still be within ``allowed``.
    Otherwise uses the longer of the two lengths as an upper bound.
    """
    lengths = F.length(state["skipped"]), F.length(gap)
    is_small = sqrt(lengths[0].cast("double") * lengths[1]) <= allowed
    can_meet_threshold = state["edits"] + F.abs(lengths[0] - lengths[1]) <= allowed
    exact_distance = when(
        can_meet_threshold & is_small, levenshtein(state["skipped"], gap)
    )
    return state["edits"] + exact_distance.otherwise(greatest(*lengths))
