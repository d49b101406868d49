"""An exact test of edit similarity, in built-in functions, that mostly takes linear time.

Edit distance is quadratic in the length of a line. But any alignment of two lines bounds it from
above, and for near copies a greedy walk along their words finds one that is good enough. A long
insertion puts the walk out of step for good, so it is tried from either end. Only where both fail
is the distance computed, for the stretch between the common beginning and the common end.

Cutting equally many characters off the same end of two lines never raises their distance. So the distance
of their first thirds, or of their last, bounds it from below and rules out most unlike pairs much sooner.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# How many words the walk looks ahead to get back in step.
_LOOKAHEAD = 8

# A longer word that is replaced counts as edited throughout, which keeps the walk linear.
_MAX_COMPARED_WORD_CHARS = 64

# Where more edits are allowed, even the ends of two lines cost so much that the walk always goes first.
_GREEDY_ALIGNMENT_EDIT_THRESHOLD = 500


def _greedy_alignment_check_sql(a: str, b: str, allowed: str) -> str:
    """SQL: whether a greedy alignment of two arrays of words edits no more characters than allowed."""
    x, y = f"get({a}, w.i)", f"get({b}, w.j)"
    # How far ahead each side has the other's word; the furthest if it hasn't.
    to_y, to_x = (
        f"pmod(coalesce(array_position(slice({words}, {at} + 1, {_LOOKAHEAD}), {word}), 0) - 1, {_LOOKAHEAD + 1})"
        for words, at, word in ((a, "w.i", y), (b, "w.j", x))
    )
    longer = f"greatest(length({x}), length({y}))"
    replaced = f"coalesce(IF({longer} <= {_MAX_COMPARED_WORD_CHARS}, levenshtein({x}, {y}), NULL), {longer} + 1)"

    def step(in_a: int, in_b: int, edits: str) -> str:
        return (
            f"struct(w.i + {in_a} AS i, w.j + {in_b} AS j, w.edits + {edits} AS edits)"
        )

    return f"""aggregate(
        sequence(0, greatest(size({a}), size({b})) * 5L div 4),
        struct(0 AS i, 0 AS j, 0L AS edits),
        (w, _) -> CASE
            WHEN w.edits > {allowed} THEN w
            WHEN {x} <=> {y} THEN {step(1, 1, "0")}
            WHEN get({a}, w.i + 1) <=> get({b}, w.j + 1) OR {to_y} = {to_x}
                THEN {step(1, 1, replaced)}
            WHEN {to_y} < {to_x} THEN {step(1, 0, f"length({x}) + 1")}
            ELSE {step(0, 1, f"length({y}) + 1")}
        END,
        w -> {x} IS NULL AND {y} IS NULL AND w.edits <= {allowed})"""


def _distance_within(a: str, b: str, allowed: str) -> str:
    """SQL: whether the edit distance of two different arrays of words, joined by spaces, is at most ``allowed``."""
    head, tail = (
        f"array_position(zip_with({first}, {second}, (x, y) -> x <=> y), false) - 1"
        for first, second in ((a, b), (f"reverse({a})", f"reverse({b})"))
    )
    common = f"least(c.head + c.tail, size({a}), size({b}))"
    middles = ", ".join(
        f"concat_ws(' ', slice({words}, c.head + 1, size({words}) - {common}), '')"
        for words in (a, b)
    )
    return f"exists(array(struct({head} AS head, {tail} AS tail)), c -> levenshtein({middles}, {allowed}) >= 0)"


def _prefix_suffix_check_sql(a: str, b: str, allowed: str) -> str:
    """SQL: whether neither the beginnings nor the endings of two lines already need more edits than allowed."""
    # Unrelated text needs some 0.7 edits for each character, so this much of it uses up what is allowed.
    kept = f"(8L * {allowed} - 4L * abs(length({a}) - length({b}))) div 5 + 6"
    cut = f"int(greatest(least(length({a}), length({b})) - ({kept}), 0))"
    # A threshold would spare little of so small a matrix, and makes each of its cells slower.
    beginnings = (
        f"levenshtein(left({a}, length({a}) - cut), left({b}, length({b}) - cut))"
    )
    endings = f"levenshtein(substr({a}, cut + 1), substr({b}, cut + 1))"
    return f"exists(array({cut}), cut -> {beginnings} <= {allowed} AND {endings} <= {allowed})"


def are_similar(first: str, second: str, percent: int, likely: bool = True) -> Column:
    """Whether the edit distance of two columns of words, joined by single spaces, leaves ``percent`` of the longer.

    ``likely`` says whether most pairs are expected to be similar. It only decides which bound is tried first.
    """
    allowed = (
        f"int(greatest(length({first}), length({second})) * {100 - percent}L div 100)"
    )
    both_ways = "array(p, struct(reverse(p.a) AS a, reverse(p.b) AS b))"
    walk = f"exists({both_ways}, way -> {_greedy_alignment_check_sql('way.a', 'way.b', 'allowed')})"
    distance = _distance_within("p.a", "p.b", "allowed")
    ends = _prefix_suffix_check_sql(first, second, "allowed")
    walks_first = "true" if likely else f"allowed > {_GREEDY_ALIGNMENT_EDIT_THRESHOLD}"
    # An array of one element only gives names to values, so that each is computed once.
    return expr(f"""exists(array({allowed}), allowed ->
        abs(length({first}) - length({second})) <= allowed
        AND ({walks_first} OR {ends})
        AND exists(
            array(struct(split({first}, ' ') AS a, split({second}, ' ') AS b)),
            p -> {walk} OR ((NOT {walks_first} OR {ends}) AND {distance})))""")
