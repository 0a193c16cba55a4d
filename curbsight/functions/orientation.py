"""Robust orientation predicates that determine which side of a line a point lies on.

Based on Shewchuk, *Adaptive Precision Floating-Point Arithmetic and Fast Robust Geometric Predicates* (1997).
The double-precision cross product is sufficient unless it is within its error bound of zero. In that case it can be
refined with compensated arithmetic or, far more slowly, summed exactly as a nonoverlapping floating-point expansion.
All three methods are valid for coordinates that are zero or between 1e-100 and 1e100 in magnitude.

Positions are pairs of SQL expressions. The orientation is 1 if the point is left of the line from ``a`` to ``b``,
-1 if it is to the right, and 0 if it is collinear.
"""

from __future__ import annotations

from collections.abc import Callable

from curbsight.functions.formula import double, let

Position = tuple[str, str]
OrientationFn = Callable[[Position, Position, Position], str]

# Error bound of the cross product, relative to the magnitude of its two terms.
_ERROR_BOUND = 2.0**-51
# Relative error bound of the compensated cross product. Its rounding errors and dropped terms total ~11 * 2 ** -106.
_CORRECTED_ERROR_BOUND = 2.0**-100
# Veltkamp splitting constant: splits a double into high and low halves whose products are exact.
_SPLITTER = 2.0**27 + 1


def cross_product(a: Position, b: Position, p: Position) -> str:
    """Return SQL for twice the signed area of the triangle, subject to rounding error."""
    return "({} - {})".format(*_cross_product_terms(a, b, p))


def cross_product_error_bound(a: Position, b: Position, p: Position) -> str:
    """Return SQL for the magnitude at or above which the sign of :func:`cross_product` is reliable."""
    return "({} * abs({} + {}))".format(
        double(_ERROR_BOUND), *_cross_product_terms(a, b, p)
    )


def sure_side(
    a: Position, b: Position, p: Position, columns: dict[str, str] | None = None
) -> str:
    """Return codegen-compatible SQL for the orientation, or null in the rare cases where doubles are inconclusive.

    The expression uses each of its two products three times. If ``columns`` is given, each product is registered
    in it (expression -> column name) and referenced by that name, so the caller must add those columns.
    """
    left, right = (
        term if columns is None else columns.setdefault(term, f"_term_{len(columns)}")
        for term in _cross_product_terms(a, b, p)
    )
    is_reliable = (
        f"abs({left} - {right}) >= {double(_ERROR_BOUND)} * abs({left} + {right})"
    )
    return f"IF({is_reliable} OR {p[0]} = {b[0]} AND {p[1]} = {b[1]}, signum({left} - {right}), NULL)"


def compensated_orientation(
    a: Position, b: Position, p: Position, output_col: str
) -> list[list[str]]:
    """Return lists of select expressions, to be added in order, that compute the orientation at twice double precision.

    ``output_col`` is null if the result is still inconclusive. Collinear points are detected whenever the
    coordinate differences are exact. All expressions are codegen-compatible.
    """
    diffs = {
        "_ab_x": (b[0], a[0]),
        "_ap_y": (p[1], a[1]),
        "_ab_y": (b[1], a[1]),
        "_ap_x": (p[0], a[0]),
    }

    def determinant(template: str) -> str:
        return f"(({template.format(u='_ab_x', v='_ap_y')}) - ({template.format(u='_ab_y', v='_ap_x')}))"

    def roundoff(diff: str, lhs: str, rhs: str) -> str:
        return f"({lhs} - ({diff} + ({lhs} - {diff}))) + (({lhs} - {diff}) - {rhs}) AS {diff}_lost"

    product_error = determinant(
        "{u}_high * {v}_high - {u} * {v} + ({u} - {u}_high) * {v}_high + {u}_high * ({v} - {v}_high)"
        " + ({u} - {u}_high) * ({v} - {v}_high)"
    )
    estimate = determinant("{u} * {v}")
    diff_error = determinant("{u} * {v}_lost + {u}_lost * {v}")
    error_bound = (
        f"{double(_CORRECTED_ERROR_BOUND)} * (abs(_ab_x * _ap_y) + abs(_ab_y * _ap_x))"
    )
    is_exact = " AND ".join(
        [f"{estimate} = 0", *(f"{diff}_lost = 0" for diff in diffs)]
    )
    return [
        [f"{lhs} - {rhs} AS {diff}" for diff, (lhs, rhs) in diffs.items()],
        [
            expr
            for diff, args in diffs.items()
            for expr in (f"{_high_half(diff)} AS {diff}_high", roundoff(diff, *args))
        ],
        [f"{estimate} + ({product_error} + {diff_error}) AS _area"],
        [
            f"IF(abs(_area) > {error_bound} OR {is_exact}, signum(_area), NULL) AS {output_col}"
        ],
    ]


def exact_side(a: Position, b: Position, p: Position) -> str:
    """Return SQL for the exact orientation. It uses higher-order functions, which Spark runs without codegen."""
    edges = (a, b), (b, p), (p, a)
    factors = ", ".join(
        f"array({u[0]}, {v[1]}), array(-({u[1]}), {v[0]})" for u, v in edges
    )
    high = _high_half("x")
    halves = f"transform(array({factors}), two -> flatten(transform(two, x -> array({high}, x - {high}))))"
    products = f"flatten(transform({halves}, h -> array(h[0] * h[2], h[0] * h[3], h[1] * h[2], h[1] * h[3])))"
    return f"coalesce({sure_side(a, b, p)}, {_exact_sum_sign(products)})"


def with_exact_orientation(build_expr: Callable[[OrientationFn], str]) -> str:
    """Build SQL with multiple orientation tests, including the large :func:`exact_side` expression only once."""
    indices: dict[tuple[Position, ...], int] = {}
    body = build_expr(
        lambda *triangle: f"sides[{indices.setdefault(triangle, len(indices))}]"
    )
    triangles = ", ".join(
        f"array({', '.join(coord for vertex in tri for coord in vertex)})"
        for tri in indices
    )
    orientation = exact_side(
        *((f"corners[{offset}]", f"corners[{offset + 1}]") for offset in (0, 2, 4))
    )
    return let(body, sides=f"transform(array({triangles}), corners -> {orientation})")


def _cross_product_terms(a: Position, b: Position, p: Position) -> tuple[str, str]:
    return (
        f"({b[0]} - {a[0]}) * ({p[1]} - {a[1]})",
        f"({b[1]} - {a[1]}) * ({p[0]} - {a[0]})",
    )


def _high_half(value: str) -> str:
    return (
        f"({value} * {double(_SPLITTER)} - ({value} * {double(_SPLITTER)} - {value}))"
    )


def _exact_sum_sign(terms: str) -> str:
    """Return SQL for the sign of an array's exact sum.

    The accumulator is a floating-point expansion, ordered by increasing magnitude. Each term is added to every
    component in turn, and the roundoff error of each addition is retained (Shewchuk's Grow-Expansion). The largest
    nonzero component determines the sign.
    """
    carry = "element_at(done, -1)"
    total = f"({carry} + part)"
    roundoff = (
        f"({carry} - ({total} - ({total} - {carry}))) + (part - ({total} - {carry}))"
    )
    add_component = (
        f"concat(slice(done, 1, size(done) - 1), array({roundoff}, {total}))"
    )
    add_term = f"filter(aggregate(parts, array(term), (done, part) -> {add_component}), part -> part != 0)"
    sign = "signum(coalesce(get(parts, size(parts) - 1), 0D))"
    return (
        f"aggregate({terms}, array(0D), (parts, term) -> {add_term}, parts -> {sign})"
    )
